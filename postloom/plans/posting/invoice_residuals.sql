SELECT * EXCLUDE (run_month) FROM invoices
