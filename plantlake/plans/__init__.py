"""Schedulable end-to-end jobs that populate or update database tables."""
