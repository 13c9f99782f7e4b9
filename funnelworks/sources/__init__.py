"""Readers for the raw tables and the semi-structured feeds ingested alongside them."""
