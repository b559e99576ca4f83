"""Finding and redacting personal data and secrets, with built-in functions only."""
