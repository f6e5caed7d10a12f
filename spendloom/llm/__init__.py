"""Text corpus preparation for language-model training: filtering, deduplication, scoring, search and tokenization.

Operators take a DataFrame of documents with a ``text`` column, plus ``doc_id`` where an identifier is needed.
Null text is always treated as empty. Other columns are ignored or passed through regardless of name,
except that an output column overwrites an input column of the same name.
"""
