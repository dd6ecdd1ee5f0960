"""Structured Streaming jobs that update tables incrementally as files arrive.

Each function starts its queries and returns them. Without an `interval`, they stop after
processing the files available at startup. Checkpoints and state are stored alongside the
outputs, so a restarted job resumes where it stopped.

No job uses a watermark: late data is always processed, so state never expires.
"""
