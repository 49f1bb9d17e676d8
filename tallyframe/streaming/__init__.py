"""Structured Streaming jobs whose results are independent of batch boundaries and restarts.

No job sets a watermark, because invoice lines can arrive months late and must never be dropped.
"""
