"""DataFrame transformations for text preprocessing and for analyzing topics and runs."""
