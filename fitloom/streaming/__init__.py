"""Structured Streaming entry points that score incoming rows or incrementally update a table or model."""
