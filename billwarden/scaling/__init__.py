"""Joins, window functions and graph algorithms that stay parallel under heavy key skew."""
