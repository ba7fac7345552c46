"""Approximate queries using data sketches."""
