"""Structured Streaming jobs that update tables as sales, traffic and corrections arrive."""
