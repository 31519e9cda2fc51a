"""Load specifications: what to load, from where, and by which rule."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum


class TableType(str, Enum):
    """The six kinds of vault table, each with its own load rule."""

    HUB = "hub"
    LINK = "lnk"
    SAME_AS_LINK = "same_as_lnk"
    SATELLITE = "sat"
    MULTI_ACTIVE_SATELLITE = "sat_subseq"
    LINK_SATELLITE = "sat_lnk"

    @classmethod
    def parse(cls, text: str | None) -> "TableType":
        """Read a table type, ignoring case and outer spaces."""
        value = (text or "").strip().lower()
        for member in cls:
            if member.value == value:
                return member
        allowed = ", ".join(m.value for m in cls)
        raise ValueError(f"unknown table type {text!r}; expected one of: {allowed}")

    @property
    def insert_only(self) -> bool:
        """Hubs and links only ever gain rows."""
        return self in (TableType.HUB, TableType.LINK, TableType.SAME_AS_LINK)

    @property
    def versioned(self) -> bool:
        return not self.insert_only


@dataclass(frozen=True)
class ControlColumns:
    """Names of the control columns every vault table carries."""

    source_system: str = "ai_src_system"
    checksum: str = "ah_checksum"
    current_flag: str = "ai_current_flag"
    sub_sequence: str = "ax_sub_sequence"


@dataclass(frozen=True)
class ColumnNames:
    """Where a target's columns are named unlike the usual ones or unlike its source's.

    ``sources`` gives the source column of each target column whose name differs.
    """

    controls: ControlColumns = ControlColumns()
    sources: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class LoadSpec:
    """One load: staged source -> vault target under one table type.

    ``partition_id`` is the source system whose slice of a hub or link is
    checked for existing keys; satellites ignore it.
    """

    source_table: str
    source_key: str
    target_table: str
    target_key: str
    table_type: TableType
    partition_id: int | None = None
    source_dataset: str = ""
    target_dataset: str = ""
    project: str = ""

    def __post_init__(self) -> None:
        if self.table_type.insert_only and self.partition_id is None:
            raise ValueError(
                f"load of {self.target_table!r} as {self.table_type.value} needs a partition id"
            )

    @property
    def source_name(self) -> str:
        """The source table, qualified by its dataset if it has one."""
        return f"{self.source_dataset}.{self.source_table}" if self.source_dataset else self.source_table

    @property
    def target_name(self) -> str:
        """The target table, qualified by its dataset if it has one."""
        return f"{self.target_dataset}.{self.target_table}" if self.target_dataset else self.target_table

    def key_columns(self, controls: ControlColumns = ControlColumns()) -> list[str]:
        """Target columns that identify a version in a versioned table."""
        if self.table_type is TableType.MULTI_ACTIVE_SATELLITE:
            return [self.target_key, controls.sub_sequence]
        return [self.target_key]
