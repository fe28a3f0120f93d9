"""Operators that turn crawled documents into training data for language models.

Documents are rows with a ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is processed without truncation;
- IDs may be null or duplicated, and each input row produces one output row;
- other columns pass through, except that an output column overwrites one of the same name;
- an empty input produces an empty result.
"""
