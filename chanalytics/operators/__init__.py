"""Reusable DataFrame operators: keyed loads, data checks, vision, sketches."""
