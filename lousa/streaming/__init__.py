"""Structured Streaming jobs over landing folders. Each resumes from its checkpoint on restart."""
