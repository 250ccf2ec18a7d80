"""Operators that turn raw documents and web pages into a training corpus for language models.

Document DataFrames have ``doc_id`` and ``text`` columns; pages have ``page_id``, ``url`` and
``html``. Embeddings have ``vec_id`` and ``embedding``, and conversations have one row per turn. IDs
may be null or duplicated; where order matters, null IDs sort last. A *word* is a sequence of
characters other than the six ASCII whitespace characters. Nothing else in the library imports this
package.
"""
