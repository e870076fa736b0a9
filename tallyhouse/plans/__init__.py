"""Batch jobs (validate, transform, aggregate, load, daily run, backfill) and table-level reports."""
