"""Restartable file-stream ingestion of report files."""
