"""An exact Jaccard self-join on word shingles for near-duplicate detection."""
