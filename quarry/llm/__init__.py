"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface and one job over a
folder of input tables. Nothing outside this package depends on it.
"""
