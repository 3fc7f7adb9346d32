"""Web archives (WARC 1.1, ISO 28500): writing and reading records, and assembling them into captures.

Each record is a row with the schema `files.RECORD_SCHEMA`.
"""
