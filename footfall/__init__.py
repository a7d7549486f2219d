"""Visitor analytics for a web shop, from raw JSON events to sessions, funnels and models."""

__version__ = "0.1.0"
