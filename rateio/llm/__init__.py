"""Text corpus preprocessing for language model training: filtering, deduplication, scoring, mixing and packing.

Documents are rows with an integer `doc_id` and a `text` column. Nothing else in the library depends on this package.
"""
