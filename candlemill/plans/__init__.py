"""Scheduled jobs: the daily load, the daily transform, the combined pipeline and maintenance."""
