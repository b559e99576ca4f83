"""Text quality filtering based on heuristic rules and perplexity."""
