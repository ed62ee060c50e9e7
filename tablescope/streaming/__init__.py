"""Streaming jobs that incrementally update stored results as files arrive.

Each job keeps its checkpoints and output under one directory. When restarted on that directory, it resumes with
exactly-once semantics. No job uses a watermark, because late data must never be dropped.
"""
