"""Structured Streaming jobs. They reuse the batch load's logic to keep results consistent.

The feeds have no arrival timestamp and rows can arrive late, so no job uses a watermark or drops
late data.
"""
