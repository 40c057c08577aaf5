"""Operators that prepare text corpora for training language models.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Operators return its rows with additional columns.
Other columns pass through regardless of name, except that an output column overwrites an input column of the same name.
An empty corpus produces an empty result with the same output schema.
"""
