"""Structured Streaming jobs. Each call resumes from its checkpoint and processes all available input."""
