"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Transformations take and return DataFrames; ``jobs`` applies them to the tables in an input
directory. Documents must have ``doc_id`` (integer) and ``text`` columns. A column added by a
transformation overwrites any input column of the same name. All other columns pass through,
regardless of their names.
"""
