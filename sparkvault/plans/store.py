"""A folder of vault tables that change version by version.

Spark cannot update Parquet in place.  A load that rewrites rows (a satellite
closing versions) writes the target's whole next version into a new folder
``<root>/<table>/v000007[.tag]``; a load that only adds rows (a hub or link)
writes just those rows into ``<root>/<table>/a000008[.tag]``.  The table is the
newest whole version (or the read-only base) plus every later added folder,
read as one scan.  A folder counts only once its rows are complete and
``_version.json`` stands beside them, which records the table's schema and the
load's counts.  So a load that fails part-way changes nothing, a reader never
sees half a load, and a table without rows keeps its columns.

Tables not yet written here are read from an optional, read-only base folder of
``<table>.parquet`` files.  A name may be qualified as ``dataset.table``; what
is written to it then stays apart from tables of that name in other datasets.
"""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^([vas])(\d{6})(?:\.([A-Za-z0-9_\-]+))?$")
_RECORD = "_version.json"
_SLICE = "sparkvault_slice"
_CURRENT, _HISTORY = f"{_SLICE}=current", f"{_SLICE}=history"

#: Gives a load's figures by name.
Counts = Callable[[], dict[str, int]]


@dataclass(frozen=True)
class Version:
    number: int
    path: str
    tag: str | None
    committed: bool
    added: bool = False
    split: bool = False


def shared_root(spark: SparkSession) -> str:
    """Shared folder for written tables: ``spark.sparkvault.warehouse`` or the checkpoint dir.

    On a cluster both must name shared storage (HDFS, object store); the
    session's checkpoint directory is used when no warehouse is configured.
    """
    root = spark.conf.get("spark.sparkvault.warehouse", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    checkpoint = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no shared folder to write tables to: set spark.sparkvault.warehouse or spark.checkpoint.dir"
            )
        # A single-machine session has no shared storage to name; its own
        # temporary folder is the shared folder.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sparkvault-"))
        checkpoint = sc.getCheckpointDir()
    return checkpoint.rstrip("/")


def new_run_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one job run under the shared root."""
    return f"{shared_root(spark)}/sparkvault/{job}-{uuid.uuid4().hex[:12]}"


class TableStore:
    """Tables addressed by name, read at their newest committed version."""

    def __init__(self, spark: SparkSession, root: str | None, base: str | Mapping[str, str] | None = None):
        """``root`` is where versions are written; None makes a read-only store over ``base``.

        ``base`` is one folder with the tables of all datasets, or a folder for
        each dataset by name; then a table counts only under its own dataset.
        """
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.base = base
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    @classmethod
    def for_run(cls, spark: SparkSession, job: str, base: str | Mapping[str, str] | None = None) -> "TableStore":
        return cls(spark, new_run_root(spark, job), base)

    # -- file system ---------------------------------------------------------
    def _exists(self, path: str) -> bool:
        p = self._Path(path)
        return bool(p.getFileSystem(self._conf).exists(p))

    def _children(self, path: str) -> list[str]:
        p = self._Path(path)
        fs = p.getFileSystem(self._conf)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    def _read_text(self, path: str) -> str:
        p = self._Path(path)
        stream = p.getFileSystem(self._conf).open(p)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def _write_text(self, path: str, text: str) -> None:
        """The file appears under its name only when it is complete."""
        p, unfinished = self._Path(path), self._Path(f"{path}.unfinished")
        fs = p.getFileSystem(self._conf)
        stream = fs.create(unfinished, True)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        if not fs.rename(unfinished, p):
            raise RuntimeError(f"could not write {path}")

    @staticmethod
    def _folder(name: str) -> str:
        return name.replace(".", "/")

    # -- versions ------------------------------------------------------------
    def versions(self, name: str) -> list[Version]:
        if self.root is None:
            return []
        out = []
        folder = f"{self.root}/{self._folder(name)}"
        for child in self._children(folder):
            m = _VERSION.match(child)
            if m:
                path = f"{folder}/{child}"
                kind = m.group(1)
                out.append(
                    Version(int(m.group(2)), path, m.group(3), self._exists(f"{path}/{_RECORD}"), kind == "a", kind == "s")
                )
        return sorted(out, key=lambda v: v.number)

    def counts(self, version: Version) -> dict[str, int]:
        """The counts that the load of a committed version recorded."""
        return json.loads(self._read_text(f"{version.path}/{_RECORD}"))["counts"]

    def current_version(self, name: str) -> Version | None:
        """The newest committed folder of either kind."""
        committed = [v for v in self.versions(name) if v.committed]
        return committed[-1] if committed else None

    def locations(self, name: str) -> list[str]:
        """Folders (or the base file) that together hold the table now."""
        committed = [v for v in self.versions(name) if v.committed]
        whole = [v for v in committed if not v.added and not v.split]
        start = whole[-1] if whole else None
        later = [v for v in committed if start is None or v.number > start.number]
        splits = [v for v in later if v.split]
        if splits:
            # Current rows of the newest split version, history of all of them.
            parts = [f"{v.path}/{_HISTORY}" for v in splits] + [f"{splits[-1].path}/{_CURRENT}"]
            return [p for p in parts if self._exists(p)]
        head = [start.path] if start else ([self.base_location(name)] if self.base_location(name) else [])
        return head + [v.path for v in later if v.added]

    def read_current(self, name: str, schema) -> DataFrame | None:
        """Current rows alone, when the table is kept split; None otherwise."""
        committed = [v for v in self.versions(name) if v.committed]
        if not committed or not committed[-1].split:
            return None
        path = f"{committed[-1].path}/{_CURRENT}"
        if not self._exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def base_location(self, name: str) -> str | None:
        dataset, _, table = name.rpartition(".")
        folder = self.base.get(dataset) if isinstance(self.base, Mapping) else self.base
        if folder is None:
            return None
        for candidate in (f"{folder.rstrip('/')}/{table}.parquet", f"{folder.rstrip('/')}/{table}"):
            if self._exists(candidate):
                return candidate
        return None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None or self.base_location(name) is not None

    def read(self, name: str) -> DataFrame | None:
        """The table as it stands, or None if there is none."""
        schema = self.schema_of(name)
        if schema is None:
            return None
        paths = self.locations(name)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def schema_of(self, name: str) -> StructType | None:
        newest = self.current_version(name)
        if newest is not None:
            return StructType.fromJson(json.loads(self._read_text(f"{newest.path}/{_RECORD}"))["schema"])
        base = self.base_location(name)
        return self.spark.read.parquet(base).schema if base else None

    def write(self, name: str, df: DataFrame, tag: str | None = None, counts: Counts | None = None) -> str:
        """Write ``df`` as the whole next version of ``name``; return its folder.

        ``counts`` is asked for the load's figures once the rows are written;
        they are kept with the version.
        """
        return self._write(name, df, tag, "v", counts)

    def append(self, name: str, df: DataFrame, tag: str | None = None, counts: Counts | None = None) -> str:
        """Add the rows of ``df`` to ``name`` as a new folder; return it."""
        return self._write(name, df, tag, "a", counts)

    def write_split(
        self, name: str, df: DataFrame, is_current, tag: str | None = None, counts: Counts | None = None
    ) -> str:
        """Write a new version kept as current rows plus new history rows, in one job.

        ``is_current`` (a boolean column) sends a row to the current slice,
        which replaces the previous one; the other rows join the history
        slices of earlier split versions, which are never rewritten.
        """
        if _SLICE in {c.lower() for c in df.columns}:
            raise ValueError(f"table {name} may not have a column named {_SLICE}")
        return self._write(name, df, tag, "s", counts, F.when(is_current, "current").otherwise("history"))

    def _write(
        self, name: str, df: DataFrame, tag: str | None, kind: str, counts: Counts | None, slices: Column | None = None
    ) -> str:
        """The folder name is never reused, so a retried or concurrent failed
        attempt cannot clobber a committed one."""
        if self.root is None:
            raise RuntimeError("this table store is read-only")
        if tag is not None and not re.fullmatch(r"[A-Za-z0-9_\-]+", tag):
            raise ValueError(f"bad version tag {tag!r}")
        existing = self.versions(name)
        number = existing[-1].number + 1 if existing else 1
        folder = f"{kind}{number:06d}" + (f".{tag}" if tag else "")
        path = f"{self.root}/{self._folder(name)}/{folder}"
        if slices is None:
            df.write.mode("errorifexists").parquet(path)
        else:
            df.withColumn(_SLICE, slices).write.mode("errorifexists").partitionBy(_SLICE).parquet(path)
        record = {"schema": df.schema.jsonValue(), "counts": counts() if counts else {}}
        self._write_text(f"{path}/{_RECORD}", json.dumps(record))
        return path
