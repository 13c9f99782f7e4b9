"""Incremental jobs. Each call processes the files that arrived since the last run and returns the output table.

No watermark is set: closings arrive months late and the ad API can restate any past day, so late
data is never dropped.
"""
