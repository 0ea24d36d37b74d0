"""Operators that turn a web crawl into training data for language models.

Documents are rows with an integer `doc_id` and a `text` column. Null text is treated as empty
throughout this package. Operators that add columns overwrite existing columns of the same name and
preserve all others.
"""
