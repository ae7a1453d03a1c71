"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface; :mod:`.queries`
applies them to a data folder's tables.
"""
