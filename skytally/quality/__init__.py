"""Detect and quarantine invalid records in a raw export."""
