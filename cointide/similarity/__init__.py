"""Exact similarity search over coins' yearly price change profiles, without an all-pairs comparison."""
