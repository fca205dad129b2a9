"""Globally sorted Parquet export that also computes each row's sort position."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from martwright.functions.expressions import aliased_columns, quoted

# Spark pads part file numbers to five digits; beyond that, file names no longer sort in partition order.
MAX_FILES = 100_000


def write_sorted(
    df: DataFrame, order_by: Sequence[str | Column], path: str
) -> DataFrame:
    """Write Parquet files sorted globally in file name order; return the rows with a 1-based ``sort_position``.

    The data is range-partitioned on all sort columns, so a skewed leading value is spread over several
    files. A row's position is the row count of all preceding files plus its index within its own file, which
    avoids a second sort.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if num_partitions > MAX_FILES:
        sorted_df = df.repartitionByRange(MAX_FILES, *order_by).sortWithinPartitions(
            *order_by
        )
    else:
        sorted_df = df.orderBy(*order_by)
    sorted_df.write.option("maxRecordsPerFile", 0).parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    indexed_df = written_df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _index"
    )
    # The sort writes one file per shuffle partition, so that setting bounds the size of this window and broadcast.
    file_counts = indexed_df.groupBy("_file").agg(
        *aliased_columns(file_rows="count(*)")
    )
    offsets = broadcast(
        file_counts.selectExpr(
            "_file", "sum(file_rows) OVER (ORDER BY _file) - file_rows AS _rows_before"
        )
    )
    return indexed_df.join(offsets, "_file").selectExpr(
        "_rows_before + _index + 1 AS sort_position", *map(quoted, df.columns)
    )
