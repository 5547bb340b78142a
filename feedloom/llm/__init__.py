"""Text corpus preparation for language model training.

Operators take a DataFrame with an integer `doc_id` and a `text` column. Unless documented otherwise:

- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Text is never truncated.
- Each input row produces one output row, including duplicates and rows with a null `doc_id`.
- Operators read only their documented columns, so other columns may have any name. Functions that filter or
  redact a DataFrame preserve all of its columns.
- Empty input produces an empty result with the usual schema.
"""
