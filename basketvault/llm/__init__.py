"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text`` and any other
columns); ``queries`` runs them over a stored corpus and returns one row per document.
"""
