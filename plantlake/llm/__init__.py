"""Text corpus preparation for language-model training: filtering, deduplication, scanning and tokenization.

The operators take DataFrames with the columns ``doc_id`` and ``text``. Nothing else in the library
depends on this package.
"""
