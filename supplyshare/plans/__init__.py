"""Queries and jobs: input folders in, result DataFrames and written tables out."""
