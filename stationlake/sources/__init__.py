"""Readers that turn stored tables, JSON payloads and text files into typed rows."""
