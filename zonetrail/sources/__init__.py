"""Schemas, readers and writers for the event log, the city list and stored tables."""
