"""Customer analytics, corporate hierarchies and account name matching."""
