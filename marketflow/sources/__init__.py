"""Readers of the landed input tables, always with their declared schemas."""
