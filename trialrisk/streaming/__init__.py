"""Structured Streaming jobs: collection, cleaning and monitoring as data arrives."""
