"""Matching passes and supporting steps, implemented as DataFrame transformations."""
