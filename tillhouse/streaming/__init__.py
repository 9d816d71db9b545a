"""Structured Streaming jobs that keep tables up to date as files land.

No job sets a watermark: sales and tier changes can arrive up to a year late and must not be dropped.
"""
