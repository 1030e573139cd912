"""Size checks before collecting or broadcasting a table, and salted joins for larger tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from oddwood.plans.scratch import Workspace

MAX_BROADCAST_BYTES = 2**25
ROWS_PER_SALT = 1_000_000

_FIELD_BYTES = 8
_ROW_BYTES = 24


def collect_if_small(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect `rows` as an Arrow table, or return None if there are more than `max_rows`.

    Only the row count is checked, so use this for rows of a known width.
    """
    table = rows.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def prepare_lookup_table(
    rows: DataFrame, workspace: Workspace | None = None
) -> DataFrame:
    """Prepare a narrow table with one row per key for joining to a large, skewed table.

    The table is materialized once, and its size is estimated during the write. A small table is
    broadcast; a larger one is shuffled by the join. Adaptive execution can then split a hot key,
    which it could not do if this side of the join still ended in an aggregation.
    """
    workspace = workspace or Workspace(rows.sparkSession)
    staged_df, size_bytes = workspace.stage_and_sum(rows, _estimate_row_bytes(rows))
    return F.broadcast(staged_df) if size_bytes <= MAX_BROADCAST_BYTES else staged_df


class HotKeys:
    """Skewed join keys, including null, that have too many rows for one task.

    Rows per key are counted once. The count is skipped if `max_rows`, a known upper bound on the
    number of rows, is at most `ROWS_PER_SALT`.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        workspace: Workspace | None = None,
        max_rows: int | None = None,
    ):
        self._keys, self._salts = list(keys), None
        if max_rows is None or max_rows > ROWS_PER_SALT:
            hot_keys_df = (
                rows.groupBy(*keys).count().filter(F.col("count") > ROWS_PER_SALT)
            )
            salts_df = hot_keys_df.select(
                F.struct(*keys), F.ceil(F.col("count") / ROWS_PER_SALT)
            )
            salts_df = prepare_lookup_table(
                salts_df.toDF("_hot_key", "_salts"), workspace
            )
            self._salts = None if salts_df.isEmpty() else salts_df

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the counted rows, or rows derived from them, to a table with one row per key.

        Supports inner and left joins. Each hot key is salted by row hash, with the number of salts
        proportional to its row count. Unlike adaptive skew join handling, this works regardless
        of the operators before and after the join.
        """
        if self._salts is None:
            return rows.join(lookup_df, self._keys, how)

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            joined_df = df.join(
                self._salts, F.struct(*self._keys) == F.col("_hot_key"), "left"
            )
            return joined_df.withColumn("_salt", salt).drop("_hot_key", "_salts")

        num_salts = F.coalesce("_salts", F.lit(1))
        salted_df = add_salt(rows, F.pmod(F.xxhash64("*"), num_salts))
        replicated_df = add_salt(
            lookup_df, F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
        )
        return salted_df.join(replicated_df, [*self._keys, "_salt"], how).drop("_salt")


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    workspace: Workspace | None = None,
) -> DataFrame:
    """Inner or left join narrow `rows` to a lookup table with one row per `key`.

    A small `lookup_df` is broadcast. Otherwise, rows are counted per key and hot keys are salted.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    workspace = workspace or Workspace(rows.sparkSession)
    lookup_df, size_bytes = workspace.stage_and_sum(
        lookup_df, _estimate_row_bytes(lookup_df)
    )
    if size_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), join_keys, how)
    return HotKeys(rows, join_keys, workspace).join(rows, lookup_df, how)


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's size in a hash table, in bytes."""
    size_bytes = F.lit(_ROW_BYTES + _FIELD_BYTES * len(rows.columns)).cast("long")
    for index, field in enumerate(rows.schema):
        if isinstance(field.dataType, StringType | BinaryType):
            size_bytes += F.zeroifnull(F.octet_length(rows[index]))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            # Each element occupies one field in memory and at least two characters as a string.
            string_bytes = F.zeroifnull(F.octet_length(rows[index].cast("string")))
            size_bytes += string_bytes.cast("long") * (_FIELD_BYTES // 2)
    return size_bytes
