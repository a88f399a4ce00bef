"""Batch jobs over patient data. Each takes its inputs and an output directory, and can be rerun."""
