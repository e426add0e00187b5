"""Structured Streaming jobs. Each job checkpoints to its output directory and resumes from there on restart."""
