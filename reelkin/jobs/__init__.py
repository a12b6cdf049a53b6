"""Offline jobs that publish tables."""
