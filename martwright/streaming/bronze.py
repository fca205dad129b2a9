"""Streaming ingestion of delivered files into bronze, loading each file exactly once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from martwright.datasets import DATASETS
from martwright.deliveries.inbox import FILE_IDENTITY
from martwright.functions.dates import utc_now
from martwright.functions.expressions import literal, aliased_columns
from martwright.operators.lineage import LINEAGE_COLUMNS, with_lineage
from martwright.operators.profiling import union_tables
from martwright.plans.bronze import DEFAULT_JOB_NAME
from martwright.session import run_concurrently
from martwright.sources.documents import field, parse_documents
from martwright.storage.scratch import materialized
from martwright.storage.tables import SegmentedTable
from martwright.streaming.first_arrivals import StreamDeduplicator
from martwright.streaming.job import StreamJob

# The bronze table shared by all datasets that are not declared in DATASETS.
UNDECLARED = "undeclared"

_BRONZE_TABLE = (
    f"if(dataset IN ({', '.join(map(literal, DATASETS))}), dataset, '{UNDECLARED}')"
)


class BronzeLoader(StreamJob):
    """Appends the raw records of each readable file to its dataset's bronze table.

    Duplicate files are skipped, and files that cannot be parsed are quarantined in full. The
    ``receipts`` table records the outcome for every file.
    """

    def __init__(
        self, spark: SparkSession, folder: str, job_name: str = DEFAULT_JOB_NAME
    ):
        super().__init__(spark, folder)
        self._job_name = job_name
        self._arrivals = StreamDeduplicator("file_no", is_new=FILE_IDENTITY)
        self.receipts = self._table("receipts")
        self.set_aside = self._table("set_aside")

    def bronze(self, dataset: str) -> SegmentedTable:
        """Return a dataset's bronze table: declared columns, extra fields in ``other_fields``, and lineage columns."""
        return self._table(f"bronze/{dataset}")

    def summary(self) -> DataFrame:
        """Count the loaded, quarantined and skipped files and the bronze rows for each dataset."""
        tables = [
            table
            for table in map(self.bronze, [*DATASETS, UNDECLARED])
            if table.exists()
        ]
        bronze_dfs = [
            table.read().selectExpr("dataset", "'row' AS outcome") for table in tables
        ]
        return (
            union_tables(
                [self.receipts.read().select("dataset", "outcome"), *bronze_dfs]
            )
            .groupBy("dataset")
            .agg(
                *aliased_columns(
                    files_loaded="count_if(outcome = 'loaded')",
                    files_set_aside="count_if(outcome = 'set_aside')",
                    files_skipped="count_if(outcome = 'skipped')",
                    bronze_rows="count_if(outcome = 'row')",
                )
            )
        )

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return self._arrivals.track(stream_df)

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = self._arrivals.flag(batch_df).withColumn(
            "content", expr("if(is_new, content, NULL)")
        )
        parsed_df = parse_documents(flagged_df).selectExpr(
            "* EXCEPT (content, column_names, status)",
            "if(is_new, status, NULL) AS status",
            "CASE WHEN NOT is_new THEN 'skipped' WHEN status = 'ok' THEN 'loaded' ELSE 'set_aside' END AS outcome",
            "if(status = 'ok', NULL, content) AS content",
            f"{_BRONZE_TABLE} AS bronze_table",
        )
        with materialized(self._spark, parsed_df) as files_df:
            metadata_columns = [
                "file_no",
                "file_name",
                "dataset",
                "file_format",
                "received_at",
                "status",
            ]
            loaded_df = files_df.filter("outcome = 'loaded'")
            target_tables = [
                name
                for (name,) in loaded_df.select("bronze_table").distinct().collect()
            ]
            run_concurrently(
                self._spark,
                lambda: self.receipts.add(
                    files_df.select(*metadata_columns, "outcome"), batch_id
                ),
                lambda: self.set_aside.add(
                    files_df.filter("outcome = 'set_aside'").select(
                        *metadata_columns, "content"
                    ),
                    batch_id,
                ),
                *(
                    partial(self._load, loaded_df, name, batch_id)
                    for name in target_tables
                ),
            )

    def _load(self, files_df: DataFrame, table_name: str, batch_id: int) -> None:
        declared_columns = (
            DATASETS[table_name].columns if table_name in DATASETS else ()
        )
        fields_sql = "transform(names, (name, i) -> named_struct('name', name, 'value', get(values, i)))"
        declared_names_sql = f"array({', '.join(map(literal, declared_columns))})"
        other_fields_sql = f"filter({fields_sql}, entry -> NOT array_contains({declared_names_sql}, entry.name))"
        table_files_df = with_lineage(
            files_df.filter(f"bronze_table = '{table_name}'"),
            self._job_name,
            col("file_name"),
            utc_now(),
        )
        records_df = table_files_df.selectExpr(
            "dataset", "file_no", *LINEAGE_COLUMNS, "inline(records)"
        ).selectExpr(
            "dataset",
            "file_no",
            "record_no",
            *map(field, declared_columns),
            f"{other_fields_sql} AS other_fields",
            *LINEAGE_COLUMNS,
        )
        self.bronze(table_name).add(records_df, batch_id)
