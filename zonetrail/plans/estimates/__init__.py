"""Sizing and profiling reports that avoid expensive brute-force computation."""
