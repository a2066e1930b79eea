SELECT snapshot, picd AS charge_code, count(*) AS line_count, min(row_no) AS first_row_no
FROM pass_on_sheet l
ANTI JOIN pass_on_accounts m ON m.picd IS NOT DISTINCT FROM l.picd
GROUP BY ALL
