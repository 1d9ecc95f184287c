"""Preparation of text corpora for training language models.

Each module holds one operator over a table of texts; :mod:`climgap.llm.queries`
applies them to the tables ``documents``, ``pages``, ``benchmark`` and ``labels``
of a folder.
"""
