"""Operators that turn a text corpus into training data for language models.

Input documents are rows with `doc_id` and `text` columns. Reporting operators return `doc_id` plus their own
output columns and ignore all other input columns. Operators that filter or rewrite documents preserve the input
columns. Inputs can therefore safely include extra columns with any name.
"""
