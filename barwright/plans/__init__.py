"""Skew-aware query plans that bound task size regardless of the row count per ticker or date.

Each helper checks group sizes first. Groups that fit in one task use a standard window or join;
oversized groups are split across tasks and produce the same result.
"""
