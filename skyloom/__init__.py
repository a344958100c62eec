"""Skyloom: link a historical star catalogue to modern catalogues, then validate and publish it."""

__version__ = "0.1.0"
