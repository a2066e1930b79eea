SELECT snapshot, feed, row_no, invoice_no, cost_center_key, billed_net, vat,
       CASE WHEN run_month IS NULL THEN 'unlisted'
            WHEN unit_no IS NULL THEN 'no_unit'
            WHEN invoice_no IS NULL THEN 'no_invoice'
            WHEN charge_code IS NULL THEN 'no_code'
            WHEN vat_code IS NULL THEN 'no_vat_code'
            WHEN customer_no IS NULL THEN 'no_customer'
            WHEN NOT EXISTS (FROM mapping m WHERE m.feed = l.feed AND m.charge_code = l.charge_code)
                THEN 'unmapped_code'
            ELSE 'incomplete_mapping'
       END AS reason
FROM lines l ANTI JOIN coded_lines USING (snapshot, feed, row_no)
