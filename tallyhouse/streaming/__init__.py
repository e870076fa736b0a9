"""Structured Streaming versions of the batch: validate, roll up, de-duplicate and gate as data arrives."""
