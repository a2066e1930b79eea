"""The head office's posting jobs, from invoice lines to import files."""
