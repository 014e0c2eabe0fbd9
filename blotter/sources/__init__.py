"""Readers and writers: stored tables, raw CSV lines and message logs."""
