"""Domain-agnostic DataFrame utilities that tolerate key skew."""
