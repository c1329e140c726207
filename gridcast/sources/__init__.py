"""Readers for the readings feed, gateway CSV uploads and stored model tables."""
