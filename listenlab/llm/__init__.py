"""Operators that prepare text corpora and vectors for language-model training.

Each module holds one operator with a general ``DataFrame -> DataFrame``
interface; ``queries`` applies them to a folder of tables.
"""
