SELECT *
FROM postings SEMI JOIN last_snapshot USING (snapshot)
WHERE NOT EXISTS (
    SELECT l.feed, l.row_no
    FROM sheet_lines l
    SEMI JOIN last_snapshot USING (snapshot)
    LEFT JOIN mapping m ON m.feed = l.feed AND m.charge_code IS NOT DISTINCT FROM l.charge_code
    GROUP BY ALL
    HAVING count(m.feed) != 1
)
