"""Operators that prepare text corpora for training language models.

Each module holds one operator on a table of documents (``doc_id``, ``text``
and more); ``queries`` applies them to the tables of a data folder.
"""
