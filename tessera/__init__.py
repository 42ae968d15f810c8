"""Batch and streaming analytics on Spark DataFrames.

Rating histograms, graph label propagation and shortest paths, sparse and
block matrix addition, relational joins and k-means, each written as Spark
DataFrame plans that Catalyst optimizes and executors run.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
