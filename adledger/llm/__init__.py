"""Operators that prepare text and embeddings for language model training.

Each operator takes and returns DataFrames. Operators that annotate rows preserve the input columns,
overwriting any that share a name with an output column. Operators that compare rows return only the
ID column and their output columns. The rest of the library does not depend on this package.
"""
