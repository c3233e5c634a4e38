"""Structured Streaming jobs over crime extract files that arrive over time.

Each job keeps its progress and state in a checkpoint folder, so stopping and restarting it
neither loses nor double-counts a file, and each can be run continuously or, with
``available_now=True``, as a catch-up run that processes every file present and stops.
"""
