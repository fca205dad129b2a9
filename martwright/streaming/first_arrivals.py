"""Streaming deduplication that identifies the first row to arrive for each dedup key.

``dropDuplicates`` keeps an arbitrary row within a batch, discards the duplicates needed for quarantine, and
shuffles all rows of a hot key to one task. Instead, this module keeps a running count per key as state,
using map-side partial aggregation. A key is new when its count in the batch equals its running count.
"""

from pyspark.sql import DataFrame

from martwright.functions.expressions import column_list, aliased_columns, quoted
from martwright.operators import ROW_NO

_SEEN_COUNT_COLUMNS = ("_kind", "_identity", "_seen")


class StreamDeduplicator:
    """Deduplicates a stream on one or more named keys, each a hash expression that is null where it does not apply."""

    def __init__(self, order_by: str = ROW_NO, **dedup_keys: str):
        self._order_by = order_by
        self._identities = dedup_keys

    def track(self, stream_df: DataFrame) -> DataFrame:
        """Union the stream's rows with the running counts of their dedup keys, for use in an update-mode query."""
        hashed_df = stream_df.selectExpr(
            "*",
            *(f"{hash_sql} AS _{name}" for name, hash_sql in self._identities.items()),
        )
        counts_df = (
            self._sightings(hashed_df)
            .groupBy("_kind", "_identity")
            .agg(*aliased_columns(_seen="count(*)"))
        )
        return hashed_df.unionByName(counts_df, allowMissingColumns=True)

    @staticmethod
    def rows(batch_df: DataFrame) -> DataFrame:
        """Return the data rows of a tracked batch with their key hashes, excluding the running counts."""
        return batch_df.filter("_seen IS NULL").drop(*_SEEN_COUNT_COLUMNS)

    def firsts(self, batch_df: DataFrame) -> DataFrame:
        """Return the first row for each new dedup key in a tracked batch. A row appears once per key it introduces."""
        data_df = self.rows(batch_df)
        return self._new(
            batch_df, data_df, f"struct({column_list(self._own_columns(data_df))})"
        ).select("_first.*")

    def flag(self, batch_df: DataFrame) -> DataFrame:
        """Return all data rows of a tracked batch, with a boolean column per dedup key marking first occurrences."""
        data_df = self.rows(batch_df)
        new_keys_df = self._new(batch_df, data_df, self._order_by).withColumnRenamed(
            "_first", self._order_by
        )
        bitmask_df = new_keys_df.groupBy(self._order_by).agg(
            *aliased_columns(_first_of="bit_or(shiftleft(1, _kind))")
        )
        flags = (
            f"getbit(coalesce(_first_of, 0), {bit}) = 1 AS {name}"
            for bit, name in enumerate(self._identities)
        )
        return data_df.join(bitmask_df, self._order_by, "left").selectExpr(
            *map(quoted, self._own_columns(data_df)), *flags
        )

    def _new(
        self, batch_df: DataFrame, data_df: DataFrame, value_sql: str
    ) -> DataFrame:
        """Return each dedup key first seen in this batch, with ``value_sql`` evaluated on its first row."""
        occurrences_df = self._sightings(
            data_df, f"{self._order_by} AS _place", f"{value_sql} AS _value"
        )
        return (
            occurrences_df.unionByName(
                batch_df.filter("_seen IS NOT NULL").select(*_SEEN_COUNT_COLUMNS),
                allowMissingColumns=True,
            )
            .groupBy("_identity", "_kind")
            .agg(
                *aliased_columns(
                    _first="min_by(_value, _place)",
                    _is_new="count(_place) = max(_seen)",
                )
            )
            .filter("_is_new")
        )

    def _sightings(self, df: DataFrame, *columns: str) -> DataFrame:
        hash_columns_sql = ", ".join(f"_{name}" for name in self._identities)
        occurrences_df = df.selectExpr(
            *columns, f"posexplode(array({hash_columns_sql})) AS (_kind, _identity)"
        )
        return occurrences_df.filter("_identity IS NOT NULL")

    def _own_columns(self, df: DataFrame) -> list[str]:
        return df.columns[: -len(self._identities)]
