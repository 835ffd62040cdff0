"""DataFrame-to-DataFrame transformations.

Any key may be heavily skewed. Operators therefore aggregate before joining, apply window
functions only to partitions whose size is bounded by the calendar, and use ``joins`` and
``ordering`` when a hot key has to be split.
"""
