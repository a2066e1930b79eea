SELECT snapshot, feed, invoice_no, segment, count(DISTINCT customer_no) AS customer_count,
       count(*) AS charge_rows, count(*) FILTER (own_segment != segment) AS misplaced_rows,
       sum(net) FILTER (own_segment != segment) AS misplaced_net,
       sum(vat) FILTER (own_segment != segment) AS misplaced_vat
FROM charges JOIN invoices USING (snapshot, feed, invoice_no)
GROUP BY ALL
HAVING misplaced_rows > 0
