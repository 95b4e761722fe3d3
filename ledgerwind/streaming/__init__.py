"""Streaming jobs that incrementally update a table as files arrive in a landing folder.

Each job takes ``landing`` and ``target`` folders and a ``Pace``, and returns the started query. The
checkpoint is stored under ``target`` and all writes are idempotent, so a job can be stopped at any time.
"""
