"""Reusable DataFrame operators: shaping, skew-safe ranking, intervals, sketches, components."""
