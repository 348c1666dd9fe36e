"""Scalar Column functions: tax-id keys, dates and report formatting."""
