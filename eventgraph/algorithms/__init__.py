"""Graph algorithms implemented as joins and aggregations on ``src``/``dst`` edge tables.

Each iteration materializes its state, which truncates the lineage and collects size and convergence
metrics. Messages are aggregated before the shuffle to avoid skew on high-degree vertices.
"""
