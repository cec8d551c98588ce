"""Batch jobs by domain. Jobs take DataFrames and paths and do not assume table locations."""
