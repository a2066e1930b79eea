SELECT snapshot, cost_center_key, if(in_voucher, 'blank_unit', 'not_in_voucher') AS reason,
       count(*) FILTER (feed = 'lease') AS lease_lines,
       count(*) FILTER (feed = 'pass_on') AS pass_on_lines,
       count(DISTINCT feed || invoice_no) AS invoice_count,
       coalesce(sum(billed_net), 0) AS billed_net
FROM lines
WHERE unit_no IS NULL
GROUP BY ALL
