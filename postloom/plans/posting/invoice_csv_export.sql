SELECT feed, invoice_no, line_no, segment, account, unit_no, process, comment, net, vat, gross
FROM postings SEMI JOIN last_snapshot USING (snapshot)
