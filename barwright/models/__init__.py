"""Fitted counterparts of the fixed rules, used to evaluate thresholds, weights and the index."""
