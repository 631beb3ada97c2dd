"""Operators that turn raw pages and documents into training data for language models.

They read ``doc_id`` and ``text``, or ``page_id``, ``url`` and ``html``. Other columns are ignored or
passed through unchanged, regardless of name. Null text is treated as empty, and empty input produces an
empty result. Each operator's docstring describes how it handles null ids, ties and duplicate rows.

Nothing else in the library depends on this subpackage.
"""
