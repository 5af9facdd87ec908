"""Operators that prepare a text corpus for language model training.

They take a DataFrame of documents with an integer `doc_id` and a `text`, and handle edge cases consistently:

- Null text is treated as empty, and long text is never truncated.
- Empty input produces an empty result with the usual schema.
- Operators read only the columns they document. When other columns are passed through, an output column
  overwrites any input column of the same name.

Each operator documents how it handles null ids, ties and duplicate rows.
"""
