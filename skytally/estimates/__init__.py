"""Approximate metrics from bounded-size sketches, for when exact results need a costly shuffle."""
