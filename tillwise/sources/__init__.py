"""Readers for purchase data, and readers and writers for results."""
