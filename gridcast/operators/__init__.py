"""DataFrame-to-DataFrame operators over meter readings and model tables."""
