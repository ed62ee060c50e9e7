"""Centroid-based and density-based clustering."""

# Label for rows that density-based clustering does not assign to any cluster.
NOISE = -1
