"""Text corpus preparation for language model training: filtering, deduplication, tokenization and packing.

Every operator takes a DataFrame with an integer `doc_id` and a `text` column, and follows these rules:

- Null text is treated as an empty string, and text is never truncated.
- Every row is a document, even if its `doc_id` is null or not unique, so a repeated row counts as a duplicate.
- Other columns are ignored, regardless of their names. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
