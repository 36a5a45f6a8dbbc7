"""Jobs that train models on historical deals."""
