"""Batch jobs that maintain tables at a caller-specified location. All are safe to rerun."""
