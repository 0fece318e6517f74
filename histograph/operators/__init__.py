"""Histogram and graph operators, all ``DataFrame -> DataFrame``."""
