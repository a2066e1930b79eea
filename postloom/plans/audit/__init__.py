"""Audit reports that show where posting drops, duplicates or misallocates amounts, and why."""
