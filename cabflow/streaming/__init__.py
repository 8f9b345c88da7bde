"""Structured Streaming jobs.

Each job takes a stream and its sinks and returns ``Output``s, which ``runner.run`` runs live or
``replay.Replay`` runs over historical data.
"""
