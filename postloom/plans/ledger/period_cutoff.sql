WITH timed AS (
    SELECT *, date_diff('month', billing_month, run_month)::INTEGER AS months_late
    FROM current_lines
    WHERE feed = 'lease' AND run_month IS NOT NULL
)
SELECT run_month, billing_month, months_late,
       CASE WHEN months_late IS NULL THEN 'unknown'
            WHEN months_late > 0 THEN 'late'
            WHEN months_late = 0 THEN 'on_time'
            WHEN months_late = -1 THEN 'prepaid'
            ELSE 'early'
       END AS timing,
       count(*) AS line_count, count(DISTINCT invoice_no) AS invoice_count,
       coalesce(sum(billed_net), 0) AS billed_net
FROM timed
GROUP BY ALL
