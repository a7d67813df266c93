"""Structured Streaming jobs: GPS normalizer, demand aggregator, live fleet state and the raw archive."""
