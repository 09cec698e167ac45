"""Structured Streaming jobs: micro-batch handlers over the message topics."""
