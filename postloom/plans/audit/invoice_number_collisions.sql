SELECT invoice_no, count(*) FILTER (feed = 'lease') AS lease_lines,
       count(*) FILTER (feed = 'pass_on') AS pass_on_lines,
       coalesce(sum(billed_net) FILTER (feed = 'lease'), 0) AS lease_net,
       coalesce(sum(billed_net) FILTER (feed = 'pass_on'), 0) AS pass_on_net,
       count(DISTINCT (feed, snapshot)) - count(DISTINCT snapshot) AS shared_snapshots,
       count(DISTINCT feed || customer_no) > count(DISTINCT customer_no) AS shared_customer
FROM sheet_lines
WHERE invoice_no IS NOT NULL
GROUP BY ALL
HAVING lease_lines > 0 AND pass_on_lines > 0
