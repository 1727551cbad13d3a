"""Readers for the message feeds and the lookup tables."""
