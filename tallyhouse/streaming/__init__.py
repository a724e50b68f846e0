"""Structured Streaming jobs that keep tables up to date between daily runs.

None of them sets a watermark, because bank records can arrive months late and must still be
included. Results do not depend on arrival order or micro-batch boundaries.
"""
