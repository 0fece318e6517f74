"""Readers and writers: raw pixel and adjacency text, typed tables, text and CSV sinks."""
