"""The star schema: its dimensions, the per-test thresholds, the views and their storage."""
