"""Structured Streaming forms of the jobs: bounded replays, checkpoints, state."""
