"""Structured Streaming jobs: latest prices, price changes, run counts and
ingestion of landed search responses, each restartable from its checkpoint."""
