"""Structured Streaming jobs that keep the hourly master table and winners current."""
