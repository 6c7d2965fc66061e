"""Iterative graph algorithms implemented with joins and aggregations.

The graph and state stay in DataFrames throughout. State is materialized to shared scratch space
between iterations, which truncates lineage and lets a job recover from executor loss.
"""
