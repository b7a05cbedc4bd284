"""Preparation of text corpora for language-model training, as Spark jobs.

Every module holds one operator with its own interface; :mod:`jobs` applies
them to the tables of a folder.  The operators take DataFrames with any extra
columns and never collect document-sized data.
"""
