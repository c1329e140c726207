"""Structured Streaming jobs over the live readings feed and gateway uploads."""
