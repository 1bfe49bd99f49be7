"""Batch jobs that read inputs, apply the transformations and write to the data lake."""
