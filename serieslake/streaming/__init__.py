"""Structured Streaming jobs. Revisions can arrive years late, so no job uses a watermark or drops late data."""
