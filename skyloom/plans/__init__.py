"""Warehouse models and downstream analyses, expressed as DataFrame transformations.

When a function takes `scope`, those columns are added to every join and grouping key. This lets
a single plan process many independent datasets at once, such as one per delivery.
"""
