SELECT snapshot, invoice_no, line_no, unit_no, prepaid, konto AS account,
       kontonavn AS account_name, prosess AS process, prosessnavn AS process_name,
       konto_tekst AS account_text, vat_code, customer_no, billed_net, vat
FROM charges
WHERE feed = 'lease'
