"""Structured Streaming jobs: rollups kept current from arriving rows, and streamed scoring."""
