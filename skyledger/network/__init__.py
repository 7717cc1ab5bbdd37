"""Graph algorithms over the route network.

Stages are aggregated into edges in one pass, and the algorithms then iterate over the edges only. Each
iteration is checkpointed to the shared workspace, so losing an executor recomputes at most one iteration.
"""
