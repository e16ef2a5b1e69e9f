"""Batch jobs that combine operators and write to a warehouse. All jobs are safe to rerun."""
