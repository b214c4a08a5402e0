"""Runnable plans: each query reads the raw extracts of a source folder and returns a DataFrame."""
