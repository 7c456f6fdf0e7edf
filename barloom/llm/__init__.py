"""Operators that prepare a text corpus for training a language model.

Operators take a DataFrame of documents with `doc_id` and `text` columns. Most return the input with
added columns, replacing any existing column of the same name. `queries` applies each operator to a
directory of tables. Nothing else in the library depends on this package.
"""
