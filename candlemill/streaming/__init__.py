"""Structured Streaming jobs on the live feeds.

Each job takes a streaming DataFrame and a warehouse and returns a configured writer; the caller sets
the trigger and starts the query.
"""
