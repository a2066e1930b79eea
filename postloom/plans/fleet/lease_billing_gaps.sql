WITH billed AS (
    SELECT vehicle, billing_month, sum(billed_net) AS previous_net,
           lead(billing_month) OVER (PARTITION BY vehicle ORDER BY billing_month) AS next_billed
    FROM current_lines
    WHERE vehicle IS NOT NULL AND billed_net > 0 AND billing_month IS NOT NULL
    GROUP BY vehicle, billing_month
)
SELECT vehicle, (billing_month + INTERVAL 1 MONTH)::DATE AS gap_start,
       (next_billed - INTERVAL 1 MONTH)::DATE AS gap_end,
       (date_diff('month', billing_month, next_billed) - 1)::INTEGER AS missing_months, previous_net
FROM billed
WHERE missing_months > 0
