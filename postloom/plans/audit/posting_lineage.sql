SELECT snapshot, feed, row_no, invoice_no, line_no, konto::VARCHAR AS account, unit_no, vehicle,
       billed_net, count(*) AS times
FROM coded_lines
GROUP BY ALL
