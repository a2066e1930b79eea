WITH totalled AS (
    SELECT *, coalesce(abs(billed_net), 0) AS weight,
           sum(weight) OVER (ORDER BY snapshot, feed, row_no) AS cumulative_net
    FROM sheet_lines
)
SELECT snapshot, feed, row_no, invoice_no, billed_net, cumulative_net,
       floor(cumulative_net)::BIGINT // 100000 - floor(cumulative_net - weight)::BIGINT // 100000
           AS hits
FROM totalled
WHERE hits > 0
