"""Structured Streaming jobs. Each job resumes from its state directory on restart."""
