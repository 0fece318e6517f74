"""Structured Streaming jobs: running histograms and component labels over arriving rows."""
