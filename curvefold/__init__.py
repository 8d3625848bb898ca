"""Regression studies on Spark for wide tables whose rows form one curve per group."""

__version__ = "0.1.0"
