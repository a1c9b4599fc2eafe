"""Scalar column expressions: time arithmetic, text splitting, parsing and rendering."""
