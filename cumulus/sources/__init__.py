"""Readers for report feeds and attribute tables, and the sinks that write results."""
