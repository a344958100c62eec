"""Generic DataFrame operators, independent of the book and its catalogues.

They are designed for heavily skewed keys: groups are pre-aggregated before the shuffle, ordered
computations run in blocks, and spatial joins are partitioned by cell.
"""
