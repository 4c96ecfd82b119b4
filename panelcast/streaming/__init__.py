"""Streaming jobs that incrementally update tables as feed files arrive.

Each job processes the files that arrived since its last run and then stops, so it can be
scheduled at any frequency. No job sets a watermark, so late data is never dropped.
"""
