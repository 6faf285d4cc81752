"""Streaming maintenance of the stored panel, daily table and country series."""
