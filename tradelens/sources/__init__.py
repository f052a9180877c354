"""Readers and writers: table scans, CSV report files, staged tables and JDBC."""
