"""Preparing text corpora for language-model training.

Each module is one operator over a table of documents (``doc_id``, ``text``)
or embeddings; ``jobs`` applies each of them to the tables of a folder.
"""
