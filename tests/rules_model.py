"""A plain-Python statement of the load rules, used as a brute-force check.

Rows are tuples; NULL is None and never equals anything, as in SQL.
"""

from __future__ import annotations

from collections.abc import Sequence


class Conflict(Exception):
    pass


def _eq(a, b) -> bool:
    return a is not None and b is not None and a == b


def _keys_eq(r, s, idx: Sequence[int]) -> bool:
    return all(_eq(r[i], s[i]) for i in idx)


def insert_only(target: list[tuple], source: list[tuple], key: int, system: int, partition: int) -> list[tuple]:
    existing = [t for t in target if _eq(t[system], partition)]
    inserts = [s for s in source if not any(_eq(s[key], t[key]) for t in existing)]
    return list(target) + inserts


def versioned(
    target: list[tuple], source: list[tuple], keys: Sequence[int], cs: int, flag: int, close_missing: bool
) -> list[tuple]:
    out = []
    inserts = []
    for s in source:
        current = [t for t in target if _eq(t[flag], 1) and _keys_eq(s, t, keys)]
        if not current:
            inserts.append(s)
        else:
            inserts.extend([s] * sum(1 for t in current if t[cs] is not None and s[cs] is not None and t[cs] != s[cs]))
    for t in target:
        if not _eq(t[flag], 1):
            out.append(t)
            continue
        matches = [s for s in source if _keys_eq(s, t, keys)]
        differs = [s for s in matches if s[cs] is not None and t[cs] is not None and s[cs] != t[cs]]
        if differs and len(matches) >= 2:
            raise Conflict(t)
        if differs or (close_missing and not matches):
            t = tuple(0 if i == flag else v for i, v in enumerate(t))
        out.append(t)
    return out + inserts
