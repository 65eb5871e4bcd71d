"""Structured Streaming jobs over files that land in a directory. Each job resumes from its checkpoint."""
