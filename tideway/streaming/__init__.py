"""Idempotent sinks and helpers for starting and monitoring streaming queries."""
