SELECT feed, invoice_no, feed || '/' || invoice_no || '.xlsx' AS path, count(*) AS data_rows,
       arg_min(segment, line_no) AS segment, arg_min(account, line_no) AS first_account,
       sum(net) AS net, sum(vat) AS vat, sum(gross) AS gross, arg_max(net, line_no) AS rounding_net
FROM postings SEMI JOIN last_snapshot USING (snapshot)
GROUP BY feed, invoice_no
