"""Structured Streaming jobs that keep warehouse tables up to date, even when input arrives out of order."""
