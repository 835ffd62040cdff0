"""Tables updated incrementally by Structured Streaming as deliveries and requests arrive.

Corrections can arrive months after their event date, so these queries set no watermark and never
drop late data. Results are independent of arrival order, batch sizes and restarts.
"""
