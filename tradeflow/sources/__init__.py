"""Readers for the trade topic, trade text files and the published tables."""
