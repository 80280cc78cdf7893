"""Training data preparation for language models: cleaning, filtering, deduplication, formatting and tokenization.

The rest of the library does not depend on this subpackage. ``queries`` applies each operator to a data folder.
"""
