"""Operators that prepare a text corpus for training language models. Nothing else in the library imports them.

Each operator takes a DataFrame of documents with an integer `doc_id` and a `text` column, and returns the same
rows with its result columns added. Unless its docstring states otherwise:

- Each input row produces one output row, so duplicates are preserved and empty input produces empty output.
- Other columns pass through, including nulls. A column with the same name as a result column is overwritten.
- Null text is treated as an empty string. Text is never truncated, regardless of length.
"""
