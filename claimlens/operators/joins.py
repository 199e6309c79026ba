"""Join helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StringType, StructType

# Upper bounds of a side that is broadcast on purpose. A dimension of places is
# far below them; a side that grows with the facts passes them at some size.
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000
DEFAULT_BROADCAST_MAX_BYTES = 128_000_000


def _field_bytes(name: str, kind: DataType) -> Column:
    value = F.col(f"`{name}`")
    if isinstance(kind, (ArrayType, MapType, StructType)):
        value = F.to_json(value)
    elif not isinstance(kind, (StringType, BinaryType)):
        return F.lit(16)
    return F.coalesce(F.octet_length(value), F.lit(0)) + 16


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS, max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES
) -> DataFrame:
    """Marks ``df`` for broadcast only after checking its rows and bytes. The
    check reads at most ``max_rows + 1`` rows; above either bound the frame is
    returned unmarked and Spark shuffles both sides (or broadcasts at run time
    if adaptive execution finds it small)."""
    size = F.lit(0)
    for field in df.schema.fields:
        size = size + _field_bytes(field.name, field.dataType)
    rows, n_bytes = df.limit(max_rows + 1).agg(F.count("*"), F.sum(size.cast("long"))).first()
    return F.broadcast(df) if rows <= max_rows and (n_bytes or 0) <= max_bytes else df
