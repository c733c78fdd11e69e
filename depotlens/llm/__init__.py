"""Operators that prepare text corpora for language-model training.

Every operator takes a documents DataFrame with the columns ``doc_id`` (a
long that identifies the document) and ``text``; further columns are ignored
or, in filtering operators, passed through.  Each module also holds the query
that applies its operator to a folder of tables.
"""
