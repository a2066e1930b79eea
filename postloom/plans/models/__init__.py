"""Jobs that fit models to the invoice data. All of them are deterministic."""
