"""Structured Streaming jobs that keep tables up to date as provider bars arrive.

These jobs accept arbitrarily late data, so they use no watermark. State is stored in versioned
tables that any executor can read, and each micro-batch is pre-aggregated before it is shuffled.
"""
