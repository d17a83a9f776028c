"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with ``doc_id`` and ``text`` and follows these conventions:

- Null text is treated as empty. Words are delimited by ASCII whitespace.
- Texts are never truncated, regardless of length.
- Per-document operators return one row per input row, even for null or duplicate ids.
- Cross-document operators require ids. They drop rows with a null id and deduplicate by id,
  keeping the row with the lexicographically greatest text.
- Extra columns are ignored regardless of name; operators that return documents pass them through.
- Empty input produces an empty result with the usual schema.
"""
