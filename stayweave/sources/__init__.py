"""Readers, writers and persisted tables. All accept full paths or URIs."""
