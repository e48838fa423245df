"""Preparation of text corpora for training language models.

Every module holds one operator on a table of documents (``doc_id``, ``text``
and any further columns) and a job that applies it to a stored folder of tables.
"""
