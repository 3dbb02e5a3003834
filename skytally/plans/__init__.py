"""Lazy DataFrame transformations shared by several jobs."""
