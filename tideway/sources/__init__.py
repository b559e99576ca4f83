"""Data sources: live connectors, recorded tables and replays of recorded data."""
