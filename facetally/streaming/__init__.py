"""Structured Streaming jobs over the face topic and the storage notices."""
