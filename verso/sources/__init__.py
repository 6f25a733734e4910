"""Readers for landed catalog data, payloads, targets, history and request tables."""
