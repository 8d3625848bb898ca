"""Utilities for scalable query plans: skew handling, bounded results and checkpointing."""
