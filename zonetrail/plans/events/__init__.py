"""Event-level jobs that flatten the log, attribute events to zones or sample them."""
