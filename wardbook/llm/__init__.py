"""Operators that turn a raw text corpus into training data.

They take any table with an id column and a text column; defaults follow the
``documents`` table (``doc_id``, ``text``). ``queries`` applies them to a data
folder.
"""
