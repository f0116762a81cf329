"""Graph algorithms on edge DataFrames with string or integer `source` and `target` columns.

They use only aggregations and joins, so a node's neighbours are never collected in a single task.
Each algorithm runs to convergence and writes every iteration to the shared checkpoint directory.
"""
