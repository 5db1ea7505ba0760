"""Readers with declared schemas for every input table and file store."""
