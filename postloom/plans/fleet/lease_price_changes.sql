WITH prices AS (
    SELECT vehicle, charge_code, billing_month, max(billed_net) AS price
    FROM current_lines
    WHERE billed_net > 0 AND billing_month IS NOT NULL
    GROUP BY ALL
)
SELECT vehicle, charge_code, now.billing_month, before.price AS previous_price, now.price,
       now.price::DOUBLE / before.price::DOUBLE AS change_ratio
FROM prices now JOIN prices before USING (vehicle, charge_code)
WHERE before.billing_month + INTERVAL 1 MONTH = now.billing_month AND before.price != now.price
