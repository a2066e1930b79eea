WITH versions AS (
    SELECT feed, invoice_no, snapshot,
           lag(snapshot) OVER (PARTITION BY feed, invoice_no ORDER BY snapshot) AS previous_snapshot
    FROM invoices
    QUALIFY previous_snapshot IS NOT NULL
)
SELECT feed, invoice_no, v.snapshot, segment, account, unit_no, process, tax_code,
       previous_snapshot,
       sum(if(p.snapshot = v.snapshot, net, -net)) AS net_change,
       sum(if(p.snapshot = v.snapshot, vat, -vat)) AS vat_change
FROM versions v JOIN postings p USING (feed, invoice_no)
WHERE p.snapshot IN (v.snapshot, previous_snapshot)
GROUP BY ALL
HAVING net_change != 0 OR vat_change != 0
