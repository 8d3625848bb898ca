"""Structured Streaming jobs that monitor a model as new measurements arrive."""
