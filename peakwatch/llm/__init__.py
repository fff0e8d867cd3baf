"""Operators that prepare text, page and embedding tables for language-model training.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables.  The rest of the library does not depend on this package.
"""
