"""Incremental intake of export rows with Structured Streaming."""
