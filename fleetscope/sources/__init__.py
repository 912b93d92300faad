"""Readers and writers: the reading history, the raw snapshot zone and result tables."""
