WITH votes AS (
    SELECT snapshot, kopcno AS cost_center_key, kostsenter_beskrivelse_3 AS unit,
           count(*) AS votes, min(row_no) AS row_no
    FROM voucher_sheet
    GROUP BY ALL
),
conflicts AS (
    SELECT snapshot, cost_center_key, sum(votes)::BIGINT AS voucher_rows,
           count(*) AS distinct_units, first(unit ORDER BY row_no) AS unit_no,
           first(unit ORDER BY unit IS NULL, votes DESC, unit) AS majority_unit
    FROM votes
    GROUP BY ALL
    HAVING distinct_units > 1
)
SELECT c.*, coalesce(sum(billed_net), 0) AS billed_net
FROM conflicts c
LEFT JOIN sheet_lines l
    ON l.snapshot = c.snapshot AND l.cost_center_key IS NOT DISTINCT FROM c.cost_center_key
GROUP BY ALL
