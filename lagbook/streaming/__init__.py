"""Streaming queries that update results incrementally as rows arrive.

Late data is never dropped: a check recorded a year after it was issued still updates its claim.
No stream sets a watermark, so results do not depend on arrival order, batching or restarts.
"""
