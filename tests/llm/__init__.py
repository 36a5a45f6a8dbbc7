"""Tests for the corpus operators, mostly against brute-force results on small edge-case inputs."""
