"""Structured Streaming jobs: the alert stream, its restarts, streaming window
averages, and the continuous publisher and listener of the topics."""
