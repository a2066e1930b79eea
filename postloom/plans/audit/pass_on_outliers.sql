WITH outlays AS (
    SELECT snapshot, row_no, invoice_no, vehicle, charge_code::BIGINT AS charge_code, billed_net
    FROM current_lines
    WHERE feed = 'pass_on' AND charge_code IS NOT NULL AND billed_net > 0
),
medians AS (
    SELECT charge_code, list_sort(list(billed_net))[(count(*) + 1) // 2] AS median_net
    FROM outlays
    GROUP BY ALL
),
deviations AS (
    SELECT charge_code, median_net,
           list_sort(list(abs(billed_net - median_net)))[(count(*) + 1) // 2]::DECIMAL(18, 6)
               AS median_deviation
    FROM outlays JOIN medians USING (charge_code)
    GROUP BY ALL
)
SELECT *
FROM outlays JOIN deviations USING (charge_code)
WHERE billed_net > median_net + 10 * median_deviation::DECIMAL(24, 6)
