SELECT snapshot, invoice_no, unit_no, customer_no, charge_code::BIGINT AS charge_code, vat_code,
       coalesce(sum(billed_net), 0) AS billed_net, coalesce(sum(vat), 0) AS vat
FROM lines
WHERE feed = 'pass_on'
  AND COLUMNS(['invoice_no', 'unit_no', 'customer_no', 'charge_code', 'vat_code']) IS NOT NULL
GROUP BY ALL
