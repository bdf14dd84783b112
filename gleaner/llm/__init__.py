"""Operators that prepare text corpora for language-model training.

Each module holds one operator (``DataFrame -> DataFrame``) and a thin
``query_...(spark, folder)`` that applies it to the stored tables.
"""
