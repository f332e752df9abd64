"""Readers for feeds and saved runs, result writers and shared storage utilities."""
