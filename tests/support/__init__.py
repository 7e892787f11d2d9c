"""Test helpers: result comparisons, plain-Python reference readers and synthetic tables."""
