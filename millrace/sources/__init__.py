"""Data sources: files, streams, local records, synthetic data and replays of stored tables."""
