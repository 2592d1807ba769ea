"""Skew-tolerant DataFrame transformations that do not require a key's rows to fit in a single task."""
