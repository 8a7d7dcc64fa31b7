"""Readers for the telemetry tables and parsers of saved text payloads."""
