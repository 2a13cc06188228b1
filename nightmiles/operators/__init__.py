"""DataFrame-to-DataFrame transformations.

The data is skewed: a hub reports many wheels under one device id, so one device may account for a
third of all rows. No operator here shuffles a device's raw rows to a single task. Each pre-aggregates
by timestamp, hour or night, so a device's group size is bounded by its time span, not its traffic.
"""
