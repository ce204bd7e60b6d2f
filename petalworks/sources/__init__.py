"""Utilities for reading files, parsing raw text and publishing catalog tables."""
