"""Jobs that process site hits, which arrive as JSON messages on a broker topic."""
