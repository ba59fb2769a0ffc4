"""Credential detection in documents."""
