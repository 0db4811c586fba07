"""Text corpus preparation for language-model training: filtering, deduplication, mixing, formatting and packing.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Other columns are ignored or passed through
unchanged, regardless of name. A word is a run of characters other than space and U+0009 to U+000D.
"""
