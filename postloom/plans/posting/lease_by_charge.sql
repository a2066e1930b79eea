SELECT snapshot, invoice_no, unit_no, charge_code, prepaid, vat_code, customer_no,
       coalesce(sum(billed_net), 0) AS billed_net, coalesce(sum(vat), 0) AS vat,
       coalesce(sum(billed_gross), 0) AS billed_gross
FROM postable_lines
WHERE feed = 'lease' AND charge_code IS NOT NULL
GROUP BY ALL
