"""Structured Streaming jobs that incrementally update stored tables.

No job uses a watermark. Duplicates and corrections can arrive months late and must still be
processed, so results are independent of row order and micro-batch boundaries.
"""
