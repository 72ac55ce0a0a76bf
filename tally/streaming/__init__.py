"""Structured Streaming versions of reports that must stay current as data lands."""
