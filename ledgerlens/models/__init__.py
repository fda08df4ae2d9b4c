"""Distributed training and inference on Spark: K-means, two neural networks and a forest."""
