SELECT * EXCLUDE (run_month) FROM ledger
