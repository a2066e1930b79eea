WITH queued AS (
    SELECT *, row_number() OVER (
               PARTITION BY vehicle, charge_code, period, billed_net
               ORDER BY snapshot, row_no) AS turn
    FROM current_lines
    WHERE feed = 'lease'
)
SELECT credit.snapshot, credit.row_no, credit.invoice_no, credit.billed_net,
       charge.snapshot AS charge_snapshot, charge.row_no AS charge_row_no,
       charge.invoice_no AS charge_invoice_no
FROM queued credit
LEFT JOIN queued charge
    ON charge.vehicle = credit.vehicle AND charge.charge_code = credit.charge_code
   AND charge.period = credit.period AND charge.billed_net = -credit.billed_net
   AND charge.turn = credit.turn
WHERE credit.billed_net < 0
