"""Structured Streaming jobs built on the batch operators. Every query resumes from its checkpoint."""
