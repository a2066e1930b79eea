"""Fleet reports derived from invoice data. Number plates are compared exactly as billed."""
