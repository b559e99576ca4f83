"""Jobs that process a stream of text lines."""
