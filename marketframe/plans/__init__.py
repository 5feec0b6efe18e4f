"""End-to-end jobs: each reads a store root and returns a DataFrame."""
