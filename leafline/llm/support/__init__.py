"""Shared utilities for the corpus operators: ragged arrays, Arrow batch processing and skew-tolerant joins."""
