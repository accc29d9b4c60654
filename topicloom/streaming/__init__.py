"""Structured Streaming jobs that incrementally update output tables.

None of them sets a watermark: late data is never dropped, so micro-batch boundaries and arrival order
don't affect the result.
"""
