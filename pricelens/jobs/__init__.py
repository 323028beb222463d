"""Batch jobs. Each takes its inputs and paths as arguments and writes its results."""
