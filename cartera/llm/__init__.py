"""Preparing text corpora for language-model training.

Every operator takes a DataFrame of documents (``doc_id``, ``text``) and returns
one row per document; extra input columns are ignored.  Nothing else in the
library imports this package.
"""
