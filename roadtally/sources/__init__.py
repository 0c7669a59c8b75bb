"""Readers for typed tables, landed JSON responses and the live fleet API."""
