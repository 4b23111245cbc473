"""Streaming jobs that process event files incrementally and resume from checkpoints."""
