"""Structured Streaming jobs that update stored tables as files, rows, uploads and mappings arrive.

Corrections can arrive months after the original data, so these jobs use no watermarks and never drop late data.
"""
