SELECT snapshot, invoice_no, line_no, konto_tekst AS account_text, unit_no, customer_no, vat_code,
       charge_desc, konto AS account, kontonavn AS account_name, prosess AS process,
       prosessnavn AS process_name, billed_net, vat
FROM charges
WHERE feed = 'pass_on'
