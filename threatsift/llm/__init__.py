"""Corpus preparation for language model training.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column; some also
read `lang` or `source`. Unless documented otherwise, every operator follows these rules:

- Null text is treated as an empty string, and text is never truncated.
- Rows are not validated or deduplicated: null IDs pass through, and every duplicate row counts.
- Extra columns never affect the result, regardless of their names.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
