"""Reusable, domain-agnostic DataFrame operators.

Keys can be heavily skewed, so no operator sends all the rows of a hot key to a single task. Order-dependent
work is partitioned into time *slices*. Each slice is processed independently, and only a fixed-size summary of
each slice is combined per key, to propagate state across slice boundaries.
"""
