"""Update the ledger for resent invoices and coding changes, and run the month-end close."""
