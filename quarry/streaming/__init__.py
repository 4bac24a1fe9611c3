"""Incremental jobs on Structured Streaming.

Sources are Parquet table folders read as file streams with a declared
schema.  Progress (offsets and operator state) lives in a checkpoint folder on
shared storage, so a stopped job resumes where it left off.  Sinks write each
micro-batch as its own numbered output, which makes a replayed batch
overwrite rather than duplicate its result.
"""
