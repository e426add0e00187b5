"""Batch jobs. Each composes operators, writes named tables under an output directory, and is safe to rerun."""
