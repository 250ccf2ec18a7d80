"""Batch jobs that read stored inputs, publish tables and return the row count per target."""
