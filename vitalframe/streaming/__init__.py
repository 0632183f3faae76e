"""Structured Streaming jobs: continuous staging, alerts, de-duplication and upserts."""
