"""The silver layer: validated, trimmed and typed tables that feed all downstream processing."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martwright.datasets import DATASETS, SILVER_TYPES
from martwright.operators.cleaning import ColumnTypes, clean
from martwright.operators.dedup import first_per_key
from martwright.operators.lineage import LINEAGE_COLUMNS, without_lineage
from martwright.operators.validation import (
    is_complete,
    get_valid_rows_two_pass,
    get_valid_rows,
)
from martwright.session import map_concurrently
from martwright.storage.commits import WrittenTable
from martwright.storage.layers import Layer
from martwright.storage.scratch import materialize


def to_silver(
    df: DataFrame, types: ColumnTypes = SILVER_TYPES, leave: tuple[str, ...] = ()
) -> DataFrame:
    """Clean validated rows. No rows are dropped, so keys that differed only in padding become duplicates."""
    return clean(df, types, leave=(*LINEAGE_COLUMNS, *leave))


def write_silver(
    layer: Layer,
    valid_tables: Mapping[str, DataFrame],
    types: ColumnTypes = SILVER_TYPES,
) -> dict[str, WrittenTable]:
    """Overwrite the silver layer with the cleaned tables, preserving lineage, row numbers and extra columns."""
    return layer.replace(
        valid_tables, lambda name: to_silver(valid_tables[name], types)
    )


class Silver:
    """Provides access to silver tables by dataset name, excluding lineage columns."""

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        scans: Mapping[str, DataFrame] | None = None,
    ):
        self._tables = dict(tables)
        self._scans = scans or {}

    def rows(self, name: str) -> DataFrame:
        """Return a table, adding any declared columns missing from its source as nulls."""
        df = without_lineage(self._tables[name])
        if name not in DATASETS or set(DATASETS[name].columns) <= set(df.columns):
            return df
        expected_schema = to_silver(
            df.sparkSession.createDataFrame([], DATASETS[name].schema)
        ).schema
        return df.withColumns(
            {
                f.name: lit(None).cast(f.dataType)
                for f in expected_schema
                if f.name not in df.columns
            }
        )

    def stored(self, names: Sequence[str]) -> "Silver":
        """Ensure the named tables are materialized for repeated reads, such as across streaming micro-batches."""
        return self

    def screened(self, names: Sequence[str]) -> "Silver":
        """Prepare the named tables for a few reads within one query, at lower cost than materializing them."""
        return self

    def unique(self, name: str) -> DataFrame:
        """Deduplicate a keyed table, keeping the first row per key to prevent join fan-out."""
        return first_per_key(self.rows(name), [DATASETS[name].key])

    def values(self, name: str, *columns: str) -> DataFrame:
        """Return each combination of values in ``columns`` at least once, for callers unaffected by duplicates."""
        return self.rows(name).select(*columns)

    def distinct(self, name: str, *columns: str) -> DataFrame:
        return self.values(name, *columns).distinct()

    def scan(self, name: str) -> DataFrame:
        """Return a direct storage scan that approximates the table, for cheap size checks and hot key detection."""
        return self._scans[name] if name in self._scans else self.rows(name)


class LazySilver(Silver):
    """Silver tables that are lazily validated and cleaned from raw data as part of the consuming query."""

    def __init__(self, read_raw: Callable[[str], DataFrame]):
        super().__init__({})
        self._read_raw = read_raw

    def rows(self, name: str) -> DataFrame:
        dataset = DATASETS[name]
        return to_silver(get_valid_rows(self._raw(name), dataset.required, dataset.key))

    def unique(self, name: str) -> DataFrame:
        # The first row for a trimmed key is also the first for its raw key, so one shuffle deduplicates both.
        dataset, raw = DATASETS[name], self._raw(name)
        non_key_columns = tuple(
            column for column in raw.columns if column != dataset.key
        )
        with_trimmed_key = clean(
            raw.filter(is_complete(raw, dataset.required)),
            SILVER_TYPES,
            leave=non_key_columns,
        )
        return clean(
            first_per_key(with_trimmed_key, [dataset.key]),
            SILVER_TYPES,
            leave=(dataset.key,),
        )

    def values(self, name: str, *columns: str) -> DataFrame:
        dataset, raw = DATASETS[name], self._raw(name)
        if dataset.key and columns != (dataset.key,):
            return super().values(name, *columns)
        # Skip validation's deduplication shuffle, since it would not change the set of values returned.
        return to_silver(
            raw.filter(is_complete(raw, dataset.required)).select(*columns)
        )

    def scan(self, name: str) -> DataFrame:
        return to_silver(self._raw(name))

    def stored(self, names: Sequence[str]) -> Silver:
        spark = self._raw(names[0]).sparkSession
        validated = self.screened(names)
        return Silver(
            map_concurrently(
                spark,
                lambda name: materialize(validated.rows(name), f"silver-{name}"),
                names,
            )
        )

    def screened(self, names: Sequence[str]) -> Silver:
        def validate_and_clean(name: str) -> DataFrame:
            return to_silver(
                get_valid_rows_two_pass(
                    self._raw(name), DATASETS[name].required, DATASETS[name].key
                )
            )

        spark = self._raw(names[0]).sparkSession
        return Silver(
            map_concurrently(spark, validate_and_clean, names),
            {name: self.scan(name) for name in names},
        )

    def _raw(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._read_raw(name)
        return self._tables[name]


def open_silver(spark: SparkSession, data_dir: str) -> Silver:
    """Open the silver layer stored in ``data_dir``, or derive it lazily if the directory holds raw tables."""
    layer = Layer(spark, data_dir)
    if layer.exists():
        return Silver(layer.read())
    return LazySilver(lambda name: DATASETS[name].read(spark, data_dir))
