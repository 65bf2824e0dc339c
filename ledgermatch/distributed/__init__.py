"""Skew-resistant joins, ordered aggregations and graph algorithms."""
