"""Exactly-once micro-batch updates of a versioned table.

``foreachBatch`` may run a batch again after a failure.  Each batch writes the
table's next version tagged with the batch id; a batch whose tagged version
already committed is skipped, so a replay never applies it twice, and a
version that failed half-way was never committed in the first place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from sparkvault.plans.store import TableStore


def batch_tag(query: str, batch_id: int) -> str:
    return f"{query}-b{batch_id:09d}"


class VersionedBatchUpdate:
    """``foreachBatch`` callback: ``table := update(table_or_None, batch)`` once per batch."""

    def __init__(
        self,
        store: TableStore,
        table: str,
        query: str,
        update: Callable[[DataFrame | None, DataFrame], DataFrame],
    ):
        self.store, self.table, self.query, self.update = store, table, query, update

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(self.query, batch_id)
        if any(v.committed and v.tag == tag for v in self.store.versions(self.table)):
            return
        current = self.store.read(self.table)
        self.store.write(self.table, self.update(current, batch), tag=tag)
