"""Structured Streaming versions of the activity and download-tracking jobs."""
