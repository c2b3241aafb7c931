"""Streaming jobs that incrementally update tables from incoming files and messages.

No job uses a watermark, so late data is never dropped. Results are independent of
arrival order, duplicate deliveries, batch sizes and restarts.
"""
