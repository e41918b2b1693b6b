"""Structured Streaming jobs. Each one resumes when restarted with the same output directory."""
