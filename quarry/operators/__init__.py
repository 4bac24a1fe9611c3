"""Relational building blocks that Spark lacks as a single call."""
