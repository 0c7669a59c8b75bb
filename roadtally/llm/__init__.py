"""Operators that prepare a text corpus for language-model training.

A documents table has an integer `doc_id`, a string `text` and optional extra columns. Unless an
operator documents otherwise:

- Null text is treated as an empty string, and text is never truncated.
- A null `doc_id` is allowed, and duplicate rows each produce their own result.
- Extra columns pass through. An output column overwrites an input column of the same name.
- Empty input produces an empty result with the same output schema.
"""
