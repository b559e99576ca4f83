"""Byte-level BPE: encode text to token ids and decode them back."""
