"""Estimation jobs: sketches of large columns and models trained on historical trips."""
