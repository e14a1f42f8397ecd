"""Reusable DataFrame operators: lookups, rankings, shares, reshaping and checks."""
