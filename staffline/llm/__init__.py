"""Operators for preparing text corpora for model training.

Each module holds one operator with its own general interface; ``corpus`` holds the
queries that apply them to the tables of a folder.  Nothing else in the package
imports this one.
"""
