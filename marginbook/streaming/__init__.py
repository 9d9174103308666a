"""Structured Streaming jobs that update tables incrementally.

Each job processes new input, updates its tables and returns the result. When rerun on the same
warehouse, it resumes from its checkpoint; if ``every`` is set, it keeps running at that trigger interval.
No job uses a watermark: taxes and refunds arrive months late, and late data must not be dropped.
"""
