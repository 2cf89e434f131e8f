"""Handwritten digit pipelines: image profiling, classifier training and scoring."""
