SELECT snapshot, feed, row_no, cost_center_key, vehicle, invoice_no, charge_code, period,
       billed_net, vat, billed_gross, vat_code, customer_no, unit_no, billing_month, prepaid
FROM lines
