"""Streaming versions of the daily counts, the anomaly set and alerts."""
