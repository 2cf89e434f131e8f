"""Content moderation pipelines: corpus building, hate-speech classification and false-negative retrieval."""
