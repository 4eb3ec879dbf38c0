"""Structured Streaming jobs: continuous intake, reconcile and reply outcome counts."""
