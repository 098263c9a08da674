"""Inputs: Parquet tables, delimited text files and spreadsheet workbooks."""
