"""Structured Streaming jobs over the change feed, the CSV drops and the
triplet deltas.  Each job checkpoints its progress under its output folder,
so a restart with the same folder resumes without losing or repeating
input."""
