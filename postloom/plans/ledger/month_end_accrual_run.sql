WITH listed AS (
    FROM lines WHERE feed = 'lease' AND run_month IS NOT NULL
),
known AS (
    SELECT close_month, listed.*
    FROM (SELECT DISTINCT run_month AS close_month FROM listed) JOIN listed ON run_month <= close_month
    QUALIFY invoice_no IS NULL
         OR snapshot = max(snapshot) OVER (PARTITION BY close_month, invoice_no)
),
billed AS (
    SELECT close_month, vehicle, charge_code, billing_month, billed_net, unit_no,
           date_diff('month', billing_month, close_month) AS age
    FROM known
    WHERE COLUMNS(['vehicle', 'charge_code', 'billing_month']) IS NOT NULL AND billed_net > 0
    QUALIFY row_number() OVER (
        PARTITION BY close_month, vehicle, charge_code, billing_month
        ORDER BY billed_net DESC, snapshot DESC, row_no DESC) = 1
),
accrued AS (
    FROM (FROM billed WHERE age = 1)
    SEMI JOIN (FROM billed WHERE age = 2) USING (close_month, vehicle, charge_code)
    ANTI JOIN (FROM billed WHERE age = 0) USING (close_month, vehicle, charge_code)
),
accounts AS (
    SELECT charge_code, min(konto) AS account
    FROM mapping WHERE feed = 'lease' GROUP BY ALL HAVING count(DISTINCT konto) = 1
)
SELECT a.close_month, a.vehicle, a.charge_code, a.unit_no, account, a.billed_net AS accrued_net,
       min(s.close_month) AS settled_month, arg_min(s.billed_net, s.close_month) AS settled_net
FROM accrued a
LEFT JOIN accounts USING (charge_code)
LEFT JOIN billed s
    ON s.vehicle = a.vehicle AND s.charge_code = a.charge_code
   AND s.billing_month = a.close_month AND s.close_month > a.close_month
GROUP BY ALL
