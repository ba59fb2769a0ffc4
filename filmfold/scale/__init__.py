"""Skew-resistant joins, rankings and graph operations for data with hot keys."""
