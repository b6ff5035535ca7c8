"""Structured Streaming jobs: the request queue read continuously, decoded, matched
with per-band waiting state, and the match stream collected back."""
