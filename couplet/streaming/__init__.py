"""Structured Streaming: score pairs as they arrive with a saved model."""
