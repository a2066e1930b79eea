WITH vehicles AS (
    SELECT unit_no, vehicle, coalesce(sum(billed_net), 0) AS billed_net
    FROM current_lines
    WHERE unit_no IS NOT NULL AND vehicle IS NOT NULL
    GROUP BY ALL
)
SELECT unit_no, (row_number() OVER (unit ORDER BY billed_net DESC, vehicle))::INTEGER AS cost_rank,
       vehicle, billed_net, sum(billed_net) OVER unit AS unit_net,
       count(*) OVER unit AS unit_vehicles
FROM vehicles
WINDOW unit AS (PARTITION BY unit_no)
QUALIFY cost_rank <= 3
