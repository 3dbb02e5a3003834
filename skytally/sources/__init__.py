"""Utilities for reading the airline's tables and storing results."""
