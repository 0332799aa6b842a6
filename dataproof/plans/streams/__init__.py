"""Streaming jobs for the platform's logs and delivered files."""
