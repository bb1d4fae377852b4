"""Structural analysis of the user messaging graph."""
