"""Structured Streaming jobs: drop loading, login lookups, registrations and traffic."""
