"""Prepare text corpora for training language models.

Operators take documents with an integer `doc_id` and a string `text`. Added columns overwrite existing columns of
the same name; all other columns are unchanged. Nothing else in the library depends on this subpackage.
"""
