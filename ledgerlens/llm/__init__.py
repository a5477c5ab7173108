"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface; ``queries`` applies them to the
corpus tables of a folder with production parameters.
"""
