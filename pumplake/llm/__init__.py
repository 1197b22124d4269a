"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Each operator's docstring lists its required input columns. Unless documented otherwise, null text is treated as an
empty string, other columns pass through, output columns overwrite input columns of the same name, and empty input
produces empty output. Each text is processed in full, so the longest must fit in a task's memory.
"""
