"""Shapley attributions and the reports built from them."""
