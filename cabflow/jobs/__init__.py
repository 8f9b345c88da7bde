"""Batch jobs that load files, publish topics and maintain stored tables."""
