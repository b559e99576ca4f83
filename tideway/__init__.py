"""Event-time analytics on Spark Structured Streaming: ad attribution, site hits, word counts."""
