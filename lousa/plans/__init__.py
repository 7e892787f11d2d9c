"""Batch jobs. Each takes DataFrames, job parameters and, if it writes output, a warehouse."""
