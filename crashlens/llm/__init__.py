"""Operators for preparing text corpora and embeddings for model training.

Each module holds one operator with a general interface (DataFrames in, DataFrames
out, column names as arguments) and the ready-to-run job built on it.
"""
