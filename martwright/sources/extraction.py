"""Source definitions and extraction into DataFrames keyed by dataset name."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from martwright.datasets import DATASETS, build_source_schema
from martwright.functions.expressions import literal, quoted
from martwright.functions.text import NULL_TOKENS
from martwright.operators import ROW_NO
from martwright.operators.profiling import profile_columns
from martwright.operators.windows import row_number, with_window_columns
from martwright.session import map_concurrently
from martwright.sources import files
from martwright.sources.database import Database
from martwright.storage.scratch import materialize

FILE_READERS = {
    "csv": files.read_csv,
    "json": files.read_json,
    "xml": files.read_xml,
    "parquet": files.read_parquet,
}
SOURCE_KINDS = (*FILE_READERS, "database")


class SourceError(RuntimeError):
    """Raised when a dataset's source is missing or cannot be read."""


@dataclass(frozen=True)
class Source:
    """Configuration for reading a dataset from files or a database.

    ``location`` is a path, or a table name in ``database``. The output columns come from the source itself.
    ``columns`` overrides the dataset's declared columns, which determine the leading columns and the schema of
    a source with no records.

    An existing ``row_no`` column is preserved as the row order. Otherwise, rows are numbered in file order or,
    for a database table, by the unique integer column ``order_by``. Either column enables partitioned reads
    over multiple connections.
    """

    dataset: str
    kind: str
    location: str
    columns: tuple[str, ...] | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    null_tokens: tuple[str, ...] = NULL_TOKENS
    database: Database | None = None
    order_by: str | None = None

    def __post_init__(self):
        if self.kind not in SOURCE_KINDS:
            raise ValueError(
                f"The source of {self.dataset} has the unknown kind {self.kind}"
            )
        if self.kind == "database" and self.database is None:
            raise ValueError(f"The source of {self.dataset} names no database")

    @property
    def name(self) -> str:
        """The file, folder or table name recorded in lineage metadata."""
        return self.location.rstrip("/").rpartition("/")[2]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the raw source rows with a ``row_no`` column."""
        with self.named_in_errors():
            return (
                self._read_table(spark)
                if self.kind == "database"
                else self._read_files(spark)
            )

    @contextmanager
    def named_in_errors(self) -> Iterator[None]:
        """Re-raise failures as a ``SourceError`` that identifies this source.

        Reads are lazy, so also wrap the action that consumes the DataFrame.
        """
        try:
            yield
        except SourceError:
            raise
        except Exception as error:
            raise SourceError(
                f"Cannot extract the dataset {self.dataset} from {self.location}"
            ) from error

    def _read_files(self, spark: SparkSession) -> DataFrame:
        schema = build_source_schema(self.columns or DATASETS[self.dataset].columns)
        df = FILE_READERS[self.kind](spark, self.location, schema, **self.options)
        df = files.with_row_numbers(df, self.location)
        return (
            files.tokens_to_null(df, self.null_tokens)
            if self.kind in ("csv", "xml")
            else df
        )

    def _read_table(self, spark: SparkSession) -> DataFrame:
        df = self.database.read(spark, self.location)
        if ROW_NO in df.columns:
            return self.database.read(spark, self.location, split_by=ROW_NO)
        if self.order_by:
            df = self.database.read(spark, self.location, split_by=self.order_by)
            return df.selectExpr(f"bigint({quoted(self.order_by)}) AS {ROW_NO}", "*")
        # Database tables are unordered, so sort a snapshot by all columns to get deterministic row numbers.
        snapshot_df = materialize(df, self.dataset)
        return with_window_columns(
            snapshot_df,
            [],
            [quoted(name) for name in snapshot_df.columns],
            **{ROW_NO: row_number()},
        )


def index_by_dataset(sources: Iterable[Source]) -> dict[str, Source]:
    """Index sources by dataset name, keeping the last source for each name."""
    return {source.dataset: source for source in sources}


def extract(spark: SparkSession, sources: Iterable[Source]) -> dict[str, DataFrame]:
    """Read all sources concurrently and return their DataFrames keyed by dataset name."""
    sources_by_dataset = index_by_dataset(sources)
    return map_concurrently(
        spark, lambda name: sources_by_dataset[name].read(spark), sources_by_dataset
    )


def build_extraction_report(
    spark: SparkSession, sources: Iterable[Source]
) -> DataFrame:
    """Compute control totals for source reconciliation: row, null and character counts per column."""
    sources_by_dataset = index_by_dataset(sources)
    tables = {
        name: df.drop(ROW_NO)
        for name, df in extract(spark, sources_by_dataset.values()).items()
    }
    kind_entries = ", ".join(
        f"{literal(name)}, '{source.kind}'"
        for name, source in sources_by_dataset.items()
    )
    profile_df = profile_columns(
        tables,
        total_length=lambda column, _: f"coalesce(sum(length(string({column}))), 0)",
    )
    return profile_df.selectExpr(
        "table_name AS dataset",
        "column_name",
        f"map({kind_entries})[table_name] AS source_kind",
        "row_count",
        "null_count",
        "total_length",
    )


def get_raw_sources(data_dir: str) -> list[Source]:
    """Return a source for each of the nine raw Parquet datasets in ``data_dir``."""
    return [
        Source(name, "parquet", dataset.path(data_dir))
        for name, dataset in DATASETS.items()
    ]
