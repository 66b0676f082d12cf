"""Structured Streaming jobs over the application feed and the submitted forms."""
