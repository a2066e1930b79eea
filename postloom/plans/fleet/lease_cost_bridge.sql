WITH this_month AS (
    SELECT vehicle, unit_no, billing_month, coalesce(sum(billed_net), 0) AS cost
    FROM current_lines
    WHERE feed = 'lease' AND unit_no IS NOT NULL AND billing_month IS NOT NULL
    GROUP BY ALL
),
month_before AS (
    SELECT * REPLACE ((billing_month + INTERVAL 1 MONTH)::DATE AS billing_month) FROM this_month
),
compared AS (
    SELECT coalesce(n.vehicle, b.vehicle) AS vehicle, unit_no, billing_month, n.cost AS this_cost,
           b.cost AS cost_before, coalesce(n.cost, 0) - coalesce(b.cost, 0) AS change
    FROM (SELECT *, [vehicle] AS plate FROM this_month) n
    FULL JOIN (SELECT *, [vehicle] AS plate FROM month_before) b
        USING (plate, unit_no, billing_month)
),
explained AS (
    SELECT *,
           CASE WHEN vehicle IS NULL THEN 'no_vehicle'
                WHEN this_cost IS NOT NULL AND cost_before IS NOT NULL THEN 'changed'
                WHEN this_cost IS NOT NULL THEN IF(EXISTS (
                    FROM month_before o WHERE o.vehicle = c.vehicle
                     AND o.billing_month = c.billing_month), 'moved_in', 'added')
                ELSE IF(EXISTS (
                    FROM this_month o WHERE o.vehicle = c.vehicle
                     AND o.billing_month = c.billing_month), 'moved_out', 'ended')
           END AS cause
    FROM compared c
)
SELECT unit_no, billing_month, coalesce(sum(cost_before), 0) AS previous_net,
       coalesce(sum(change) FILTER (cause = 'added'), 0) AS added_net,
       coalesce(sum(change) FILTER (cause = 'ended'), 0) AS ended_net,
       coalesce(sum(change) FILTER (cause = 'moved_in'), 0) AS moved_in_net,
       coalesce(sum(change) FILTER (cause = 'moved_out'), 0) AS moved_out_net,
       coalesce(sum(change) FILTER (cause = 'changed'), 0) AS changed_net,
       coalesce(sum(change) FILTER (cause = 'no_vehicle'), 0) AS no_vehicle_net,
       coalesce(sum(this_cost), 0) AS net
FROM explained
GROUP BY ALL
