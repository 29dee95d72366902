"""Text corpus preparation for language-model training: filtering, deduplication and mixing.

Every operator takes a DataFrame of documents with an integer `doc_id` and a `text` column. Null
text is treated as empty. Unless otherwise noted, words are split on ASCII whitespace.
"""
