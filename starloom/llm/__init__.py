"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Unless documented
otherwise, operators pass all other columns through, overwrite columns that share a name with an
output column, and return an empty DataFrame with the usual schema for empty input.
"""
