"""Project a source onto a target's columns before it is compared or inserted.

Columns are matched by name, ignoring case, or by position in schema order.
Each source value is cast to the target column's type; a value that cannot
be represented there fails the job instead of turning into NULL or losing a
fraction, digits or a time of day.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DateType, DecimalType, MapType, StringType, StructField, StructType


class AlignmentError(ValueError):
    """The source cannot supply the target's columns."""


def _holds_map(data_type: DataType) -> bool:
    return "map<" in data_type.simpleString()


def _same_values(a: DataType, b: DataType) -> bool:
    """Whether two types hold the same values, whatever their fields are called."""
    if isinstance(a, StructType) and isinstance(b, StructType):
        return len(a) == len(b) and all(_same_values(x.dataType, y.dataType) for x, y in zip(a.fields, b.fields))
    if isinstance(a, ArrayType) and isinstance(b, ArrayType):
        return _same_values(a.elementType, b.elementType)
    if isinstance(a, MapType) and isinstance(b, MapType):
        return _same_values(a.keyType, b.keyType) and _same_values(a.valueType, b.valueType)
    return a == b


def _nullable(data_type: DataType) -> DataType:
    """The type with NULL allowed everywhere within, as a cast that may fail gives NULL there."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_nullable(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType([StructField(f.name, _nullable(f.dataType)) for f in data_type.fields])
    return data_type


def _as_before(col: Column, converted: Column, source_type: DataType, target_type: DataType) -> Column:
    """Whether a converted value still says all that the source value did."""
    if not isinstance(source_type, StringType):
        return converted.try_cast(_nullable(source_type)).eqNullSafe(col)
    # Text may write one value in several ways, so it is compared as a value of a wider type.
    if isinstance(target_type, DecimalType):
        return converted.try_cast("double").eqNullSafe(col.try_cast("double"))
    if isinstance(target_type, DateType):
        return converted.try_cast("timestamp_ntz").eqNullSafe(col.try_cast("timestamp_ntz"))
    return converted.isNotNull()


def _convert(col: Column, source_type: DataType, target_type: DataType, name: str) -> Column:
    if source_type == target_type:
        return col
    if _same_values(source_type, target_type):
        return col.cast(target_type)  # only names or nullability within differ
    if not _holds_map(source_type):
        converted = col.try_cast(_nullable(target_type))
        return F.when(
            col.isNotNull() & ~_as_before(col, converted, source_type, target_type),
            F.raise_error(F.lit(f"value of column {name} does not fit type {target_type.simpleString()}")),
        ).otherwise(converted)
    # Maps cannot be compared, so their keys and values are converted as two arrays.
    if isinstance(source_type, MapType) and isinstance(target_type, MapType):
        keys = _convert(F.map_keys(col), ArrayType(source_type.keyType), ArrayType(target_type.keyType), name)
        values = _convert(F.map_values(col), ArrayType(source_type.valueType), ArrayType(target_type.valueType), name)
        return F.map_from_arrays(keys, values)
    raise AlignmentError(f"column {name}: maps within {source_type.simpleString()} cannot be converted without loss")


def align(
    source: DataFrame,
    target_schema: StructType,
    column_map: Mapping[str, str] | None = None,
    by: str = "name",
) -> DataFrame:
    """Return ``source`` with exactly the target's columns, order and types.

    ``column_map`` maps target column -> source column for names that differ
    (for example a source key named unlike the target key).  With
    ``by="position"`` the i-th source column feeds the i-th target column and
    the counts must agree.
    """
    fields = {f.name: f for f in source.schema.fields}
    if by == "position":
        if len(source.schema.fields) != len(target_schema.fields):
            raise AlignmentError(
                f"source has {len(source.schema.fields)} columns, target {len(target_schema.fields)}"
            )
        pairs = list(zip(target_schema.fields, source.schema.fields))
    elif by == "name":
        lowered: dict[str, str] = {}
        for name in fields:
            lowered.setdefault(name.lower(), name)
        mapped = {k.lower(): v for k, v in (column_map or {}).items()}
        pairs = []
        missing = []
        for target_field in target_schema.fields:
            wanted = mapped.get(target_field.name.lower(), target_field.name)
            found = wanted if wanted in fields else lowered.get(wanted.lower())
            if found is None:
                missing.append(target_field.name)
            else:
                pairs.append((target_field, fields[found]))
        if missing:
            raise AlignmentError(f"source lacks target columns: {', '.join(missing)}")
    else:
        raise ValueError(f"unknown alignment mode {by!r}; use 'name' or 'position'")
    return source.select(
        *[
            _convert(F.col(f"`{src.name}`"), src.dataType, tgt.dataType, tgt.name).alias(tgt.name)
            for tgt, src in pairs
        ]
    )


def missing_columns(
    source_schema: StructType, target_schema: StructType, column_map: Mapping[str, str] | None = None
) -> list[str]:
    """Target columns that no source column supplies, names compared ignoring case."""
    have = {f.name.lower() for f in source_schema.fields}
    mapped = {k.lower(): v.lower() for k, v in (column_map or {}).items()}
    return [f.name for f in target_schema.fields if mapped.get(f.name.lower(), f.name.lower()) not in have]
