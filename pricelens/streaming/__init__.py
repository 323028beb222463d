"""Streaming jobs that update tables as input files arrive and resume from checkpoints."""
