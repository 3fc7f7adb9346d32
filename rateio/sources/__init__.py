"""Data sources: readers for Parquet tables, folders of files and Excel workbooks."""
