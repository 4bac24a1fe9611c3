"""Preparation of text collections for language-model training, on Spark DataFrames."""
