"""Readers and writers: input tables, the landing area, lake layers and published tables."""
