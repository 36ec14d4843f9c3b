"""Structured Streaming jobs. Each resumes from its own checkpoint without losing or duplicating rows."""
