"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames and returns a DataFrame. Documents are rows with an integer `doc_id`
and a string `text`. Extra columns never affect the result, regardless of their names.
"""
