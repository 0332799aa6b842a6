"""Structured Streaming jobs.

Each job stores its checkpoint and tables under one folder. When restarted on that folder, it
resumes with exactly-once semantics. Its output does not depend on how the stream is split into
micro-batches.
"""
