"""Jobs that monitor input feeds and streaming queries."""
