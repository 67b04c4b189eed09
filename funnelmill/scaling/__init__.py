"""Utilities that keep results exact and execution parallel under heavy key skew."""
