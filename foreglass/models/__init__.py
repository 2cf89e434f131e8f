"""Model training, persistence and inference on Spark."""
