"""Readers for the warehouse's raw tables, in batch and as streams."""
