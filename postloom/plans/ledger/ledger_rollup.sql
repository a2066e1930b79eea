SELECT (4 - bit_count(grouping(run_month, segment, account, unit_no)))::INTEGER AS depth,
       run_month, segment, account, unit_no, sum(net) AS net, sum(vat) AS vat, sum(gross) AS gross,
       count(*) AS posting_rows, count(DISTINCT (feed, invoice_no)) AS invoice_count
FROM ledger
GROUP BY ROLLUP (run_month, segment, account, unit_no)
HAVING posting_rows > 0
