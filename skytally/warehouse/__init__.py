"""Warehouse tables for downstream consumers, and the jobs that refresh them."""
