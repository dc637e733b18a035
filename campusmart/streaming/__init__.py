"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Records can reach the registrar more than a year late, so no job uses a watermark or drops late data. Each job keeps
its tables and checkpoint under one folder and resumes from there with exactly-once semantics: a replayed micro-batch
has the same label as before, and a stored table skips writes whose label is already committed.
"""
