"""Domain transformations. Each takes DataFrames and returns a DataFrame without modifying stored tables.

Most are lazy. Those that reuse an intermediate result materialize it eagerly in the shared scratch directory.
"""
