"""Warehouse queries. Each takes a session and a warehouse path and returns a DataFrame without modifying the
warehouse. Queries that also write files accept an output directory, which defaults to scratch space.
"""
