"""Operators that prepare text corpora for training language models.

Each module holds one operator with its DataFrame interface; ``queries`` applies them to the
``documents`` and ``pages`` tables of a folder.
"""
