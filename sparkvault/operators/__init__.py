"""DataFrame operators: alignment, the two load cores, audits and checks."""

from sparkvault.operators.align import AlignmentError, align
from sparkvault.operators.audit import ACTION, change_set, load_counts, strip_action
from sparkvault.operators.insert_only import insert_only_load
from sparkvault.operators.versioned import versioned_load

__all__ = [
    "ACTION",
    "AlignmentError",
    "align",
    "change_set",
    "insert_only_load",
    "load_counts",
    "strip_action",
    "versioned_load",
]
