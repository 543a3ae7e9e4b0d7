"""Text preprocessing for language model training: filtering, deduplication, decontamination, archiving and packing.

Operators take documents with `doc_id` and `text` columns and follow these conventions:

- Null text is treated as an empty string. Text is never truncated.
- Rows with a null id are dropped. Rows are deduplicated by id, keeping the lexicographically greatest text.
- Extra columns are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""
