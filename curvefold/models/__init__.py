"""Fitting, stacking and scoring of regression models."""
