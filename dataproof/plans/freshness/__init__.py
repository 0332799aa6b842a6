"""Freshness and timeliness monitoring for the platform's assets."""
