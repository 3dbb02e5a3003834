"""Basic analytical views: filters, joins, aggregations and derived columns.
Each returns a lazily evaluated DataFrame that can be filtered or joined further.
"""
