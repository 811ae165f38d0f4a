"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of texts; ``jobs`` applies them to
the tables of a folder with production parameters.  All of them treat a null
text as empty, keep every row and read whole texts.
"""
