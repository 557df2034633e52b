"""Readers, writers and directory conventions for publishing job outputs atomically."""
