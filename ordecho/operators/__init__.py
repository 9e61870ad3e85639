"""Reusable DataFrame operators: sequences, latest-per-group, string lists, positions."""
