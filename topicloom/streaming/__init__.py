"""Structured Streaming jobs that incrementally update the corpus, its counts and its topics.

Each ``stream_*`` job reads a table in the data directory as a file stream, processes all available data, and returns
its output table. The checkpoint is stored in ``output_dir``, so a rerun with the same directory processes only the
files added since the last run.
"""
