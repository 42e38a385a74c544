"""Reusable DataFrame building blocks."""

from shelfstat.operators.relational import (
    collapse_repeats,
    evaluate_once,
    nearest_value,
    ordered,
    top_k,
    top_k_per_group,
)

__all__ = ["collapse_repeats", "evaluate_once", "nearest_value", "ordered", "top_k", "top_k_per_group"]
