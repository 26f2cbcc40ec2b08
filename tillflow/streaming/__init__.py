"""Structured Streaming jobs over the feed. Each resumes from its checkpoint and is safe to replay."""
