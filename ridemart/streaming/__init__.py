"""Structured Streaming jobs that process incoming trip files.

Each job takes the stream from ``feed.read_feed`` and returns a ``StreamJob``, ready to start.
"""
