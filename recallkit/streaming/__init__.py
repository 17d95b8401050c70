"""Structured Streaming jobs that keep stored tables up to date, applying each micro-batch exactly once."""
