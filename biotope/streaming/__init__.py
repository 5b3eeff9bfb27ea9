"""Structured Streaming jobs: the same operators over arriving rows, with progress
checkpoints so a stopped job resumes without loss or repeats."""
