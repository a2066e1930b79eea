WITH leased AS (
    SELECT DISTINCT vehicle, billing_month
    FROM current_lines
    WHERE billed_net > 0 AND billing_month IS NOT NULL
),
outlays AS (
    SELECT vehicle, run_month, count(*) AS line_count, coalesce(sum(billed_net), 0) AS billed_net
    FROM current_lines
    WHERE feed = 'pass_on' AND vehicle IS NOT NULL AND run_month IS NOT NULL
    GROUP BY ALL
)
SELECT outlays.*, max(billing_month) FILTER (billing_month < run_month) AS last_leased_month,
       min(billing_month) FILTER (billing_month > run_month) AS next_leased_month
FROM outlays LEFT JOIN leased USING (vehicle)
GROUP BY ALL
HAVING count(*) FILTER (billing_month = run_month) = 0
