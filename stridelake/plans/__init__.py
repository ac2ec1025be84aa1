"""Batch jobs with path-based inputs and outputs."""
