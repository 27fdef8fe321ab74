"""Shared utilities for corpus operators, at the DataFrame level and inside Spark tasks."""
