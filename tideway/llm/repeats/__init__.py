"""Exact substring deduplication of a corpus, using a suffix array or an FM-index."""
