"""Batch jobs that chain the operators and keep the stored tables up to date."""
