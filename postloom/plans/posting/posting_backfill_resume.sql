WITH used AS (
    SELECT c.snapshot, c.feed, c.charge_code, count(m.feed) AS mapping_rows
    FROM (SELECT DISTINCT snapshot, feed, charge_code FROM sheet_lines) c
    LEFT JOIN mapping m ON m.feed = c.feed AND m.charge_code IS NOT DISTINCT FROM c.charge_code
    GROUP BY ALL
),
checked AS (
    SELECT snapshot, count(*) FILTER (mapping_rows != 1) AS bad_codes
    FROM snapshot_files LEFT JOIN used USING (snapshot)
    WHERE NOT starts_with(snapshot, '~$')
    GROUP BY ALL
)
SELECT c.snapshot, if(bad_codes > 0, 'refused', 'posted') AS status, bad_codes,
       count(DISTINCT feed || invoice_no) AS invoice_count, count(line_no) AS posting_rows,
       coalesce(sum(net), 0) AS net, coalesce(sum(vat), 0) AS vat
FROM checked c LEFT JOIN postings p ON p.snapshot = c.snapshot AND bad_codes = 0
GROUP BY ALL
