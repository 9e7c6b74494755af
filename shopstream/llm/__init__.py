"""Preparation of text corpora for language-model training.

Each module holds one operation on tables of documents, pages or vectors;
``jobs`` applies them to the named tables of a folder.  Nothing outside this
subpackage imports it.
"""
