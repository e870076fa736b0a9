"""Readers and writers: the raw zone's text files, stage data, reports and warehouse tables."""
