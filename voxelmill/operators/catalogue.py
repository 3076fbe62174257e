"""Join per-volume metadata to voxels, planes or tiles while avoiding skew from large volumes."""

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod

from voxelmill.schema import SHAPE_COLUMNS

# With a few numeric columns, this many rows make a broadcast table of about 100 MB.
MAX_BROADCAST_ROWS = 2_000_000

_SALTS = 32

_row_count_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def _fits_broadcast(df: DataFrame) -> bool:
    """Check whether `df` is small enough to broadcast. The row count is cached and reused across joins."""
    if df not in _row_count_cache:
        _row_count_cache[df] = df.count()
    return _row_count_cache[df] <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is within the row limit. Assumes it has only a few numeric columns."""
    return broadcast(df) if _fits_broadcast(df) else df


def join_by_volume(
    rows: DataFrame,
    per_volume: DataFrame,
    how: str = "inner",
    columns: Sequence[str] = ("*",),
    spread_by: str = "z",
) -> DataFrame:
    """Join `rows`, which may be a stream, to a few `columns` of a table with one row per volume_id.

    `rows` can be heavily skewed towards one volume, so they are never shuffled by volume_id alone. `per_volume` is
    broadcast if it is small. Otherwise the join key is salted with the `spread_by` column of `rows`, which distributes
    a volume across many tasks. Both strategies read `rows` once and return the same result.
    """
    metadata = per_volume.select(*columns)
    if _fits_broadcast(per_volume):
        return rows.join(broadcast(metadata), "volume_id", how)
    replicated = metadata.withColumn("salt", explode(lit(list(range(_SALTS)))))
    salted = rows.withColumn("salt", pmod(F.hash(spread_by), lit(_SALTS)))
    return salted.join(replicated.hint("merge"), ["volume_id", "salt"], how).drop(
        "salt"
    )


def with_shape(rows: DataFrame, volumes: DataFrame, how: str = "inner") -> DataFrame:
    """Add each row's x_dim and y_dim from the catalogue. An inner join drops volumes that are not listed."""
    return join_by_volume(rows, volumes, how, ("volume_id", *SHAPE_COLUMNS))
