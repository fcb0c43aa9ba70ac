"""Text corpus preprocessing for language model training: filtering, deduplication and tokenization.

Document operators read the ``doc_id`` (integer) and ``text`` columns. Nothing else in the library
depends on this subpackage.
"""
