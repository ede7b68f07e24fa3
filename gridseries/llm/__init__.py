"""Preparation of language-model training data on Spark.

Each module holds one operation on a corpus, from de-duplication to tokenization, as functions
from DataFrames to DataFrames. ``queries`` applies them to whole tables.
"""
