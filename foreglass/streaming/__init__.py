"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job takes a :class:`~foreglass.streaming.feed.Feed` and an output directory, which also holds its checkpoint. When
restarted on the same directory, a job resumes without losing or duplicating rows. No job uses a watermark, so
late-arriving rows are always processed.
"""
