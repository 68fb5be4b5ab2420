"""Operators for preparing language-model training data.

They clean, de-duplicate, score, mix and shard a table of documents. Each
operator takes a DataFrame and returns one; ``jobs`` applies them to a folder
of tables.
"""
