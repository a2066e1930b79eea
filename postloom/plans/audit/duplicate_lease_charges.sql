SELECT vehicle, charge_code, period, billed_net, count(*) AS line_count,
       count(DISTINCT invoice_no) AS invoice_count, min(snapshot) AS first_snapshot,
       first(row_no ORDER BY snapshot, row_no) AS first_row_no,
       sum(billed_net) - min(billed_net) AS excess_net
FROM current_lines
WHERE feed = 'lease' AND billed_net > 0
  AND COLUMNS(['vehicle', 'charge_code', 'period']) IS NOT NULL
GROUP BY ALL
HAVING line_count > 1
