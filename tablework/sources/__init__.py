"""Readers for tables, CSV files, URLs, ZIP archives, workbooks and JSON pages. All decoding runs on executors."""
