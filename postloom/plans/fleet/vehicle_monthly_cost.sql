WITH months AS (
    SELECT vehicle, coalesce(billing_month, run_month) AS cost_month,
           coalesce(sum(billed_net) FILTER (feed = 'lease'), 0) AS lease_net,
           coalesce(sum(billed_net) FILTER (feed = 'pass_on'), 0) AS pass_on_net,
           coalesce(sum(billed_net), 0) AS total_net
    FROM current_lines
    WHERE vehicle IS NOT NULL AND run_month IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       sum(total_net) OVER (so_far RANGE BETWEEN INTERVAL 2 MONTH PRECEDING AND CURRENT ROW)
           AS trailing_net,
       sum(total_net) OVER so_far AS running_net
FROM months
WINDOW so_far AS (PARTITION BY vehicle ORDER BY cost_month)
