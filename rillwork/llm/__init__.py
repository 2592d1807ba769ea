"""Text preprocessing for language model training: filtering, deduplication, scanning, tokenising and sharding.

Document operators take a DataFrame with `doc_id` and `text` columns. Unless documented otherwise:

- Each operator returns one row per input row, so empty input gives empty output.
- Null text is treated as empty. Text is never truncated, and memory use is proportional to the individual text.
- Rows with the same id and text are one document and get the same result. Rows that share only an id, or have
  a null id, are separate documents. Documents are ordered by id (nulls last), then by a hash of the text.
- Other columns pass through unchanged, regardless of name, unless an output column overwrites them.
"""
