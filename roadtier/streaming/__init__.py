"""Structured Streaming jobs: landing files into Bronze, and Silver, counts and scores over it."""
