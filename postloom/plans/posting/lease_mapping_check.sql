SELECT snapshot, charge_code, count(*) AS line_count, min(row_no) AS first_row_no
FROM sheet_lines l
ANTI JOIN mapping m ON m.feed = l.feed AND m.charge_code IS NOT DISTINCT FROM l.charge_code
WHERE feed = 'lease'
GROUP BY ALL
