SELECT * EXCLUDE (run_month) FROM invoices WHERE abs(residual) > 100
