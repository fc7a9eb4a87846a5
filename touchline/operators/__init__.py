"""Analytical jobs: each reads the datasets in a directory and returns one DataFrame."""
