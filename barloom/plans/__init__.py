"""Batch jobs that each read a directory of input tables and return a DataFrame."""
