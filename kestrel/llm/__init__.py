"""Operators that turn a table of documents into training data.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and
whatever else it carries) and returns a DataFrame.  Each module ends with the
query that applies its operator to the whole ``documents`` table of a folder.
"""
