"""Readers for Parquet tables, folders of workbooks, and the workbooks themselves."""
