"""Data layers: sets of named Parquet tables that each run replaces atomically."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from martwright.session import map_concurrently
from martwright.storage.commits import CommitLog, WrittenTable, write_parquet
from martwright.storage.folders import generate_folder_name


def serialize_tables(tables: Mapping[str, WrittenTable]) -> dict:
    """Convert table metadata to a JSON-serializable dict for a commit file."""
    return {name: asdict(table) for name, table in tables.items()}


def deserialize_tables(metadata: Mapping[str, dict]) -> dict[str, WrittenTable]:
    return {name: WrittenTable(**table) for name, table in metadata.items()}


def read_all(
    spark: SparkSession, tables: Mapping[str, WrittenTable]
) -> dict[str, DataFrame]:
    return {name: table.read(spark) for name, table in tables.items()}


@contextmanager
def _table_error_context(table: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        error.add_note(f"While writing the table {table}")
        raise


class Layer:
    """Tables stored under ``<folder>/<snapshot>/<table>``. Reads use the latest published snapshot.

    A run that fails partway publishes nothing, so readers still see the previous run's complete tables.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._log = CommitLog(spark, folder)

    def exists(self) -> bool:
        return "tables" in self._log.state()

    def tables(self) -> dict[str, WrittenTable]:
        state = self._log.state()
        if "tables" not in state:
            raise FileNotFoundError(f"No layer has been published in {self._folder}")
        return deserialize_tables(state["tables"])

    def read(self) -> dict[str, DataFrame]:
        return read_all(self._spark, self.tables())

    def write(
        self,
        names: Iterable[str],
        build_table: Callable[[str], DataFrame],
        error_context: Callable[[str], AbstractContextManager] = _table_error_context,
    ) -> dict[str, WrittenTable]:
        """Build and write the named tables concurrently, each inside ``error_context``, without publishing them."""
        snapshot_path = f"{self._folder}/{generate_folder_name()}"

        def write_table(name: str) -> WrittenTable:
            with error_context(name):
                return write_parquet(build_table(name), f"{snapshot_path}/{name}")

        return map_concurrently(self._spark, write_table, names)

    def publish(self, tables: Mapping[str, WrittenTable]) -> dict[str, WrittenTable]:
        """Atomically commit the tables as the layer's current snapshot."""
        self._log.commit({"tables": serialize_tables(tables)})
        return dict(tables)

    def replace(
        self, names: Iterable[str], build_table: Callable[[str], DataFrame]
    ) -> dict[str, WrittenTable]:
        return self.publish(self.write(names, build_table))
