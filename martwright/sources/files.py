"""CSV, JSON, XML and Parquet readers that preserve the source's columns and row order.

Strings are returned verbatim. Empty, truncated or malformed files fail the read instead of silently dropping
rows. JSON Lines, Parquet, CSV with ``multiLine=false`` and large JSON documents are split across tasks. Any other
file is parsed by a single task; if it is large, it is streamed and its rows are repartitioned right after parsing.
"""

import json
import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from martwright.functions.expressions import (
    column_list,
    literal,
    aliased_columns,
    quoted,
)
from martwright.functions.text import null_if_token
from martwright.operators import ROW_NO
from martwright.operators.joins import lookup
from martwright.operators.windows import (
    lead,
    last_non_null,
    running_sum,
    with_window_columns,
)
from martwright.session import get_conf_bytes
from martwright.sources.documents import (
    decode_json_array,
    decode_json_columns,
    strip_byte_order_mark,
)
from martwright.storage.folders import Folder
from martwright.storage.scratch import materialize

# Reads fail above this many distinct field names, since the names are then assumed to be data values.
MAX_COLUMNS = 10_000

# A row's position in its source. Every reader adds these columns; with_row_numbers consumes and drops them.
_POSITION_COLUMNS = ("_file", "_split_start", "_place")
_SPLIT_EXPRS = (
    "_metadata.file_path AS _file",
    "_metadata.file_block_start AS _split_start",
)

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROWS_PER_TASK = 2**33
_SCAN_POSITION_EXPRS = (
    *_SPLIT_EXPRS,
    f"pmod(monotonically_increasing_id(), {_ROWS_PER_TASK}) AS _place",
)

_SNIFF_BYTES = 1 << 20
_XML_BATCH_RECORDS = 5000
_XML_CHUNK_TAGS = 256
_XML_FEED_BYTES = 1 << 14

_JSON_ESCAPE = literal(r"\\.")
_JSON_COLUMN_NAME = literal(r'\A\s*+\{?\s*+("(?:[^"\\]++|\\.)*+")')
_JSON_STRAY_COMMA = literal(r"\A\s*+(?:[\]}]|\z)|[\[{]\s*+\z")


@dataclass(frozen=True)
class _Files:
    """Summary of a source's file listing."""

    first: str
    total_bytes: int
    largest_bytes: int

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "_Files":
        listing_df = spark.read.format("binaryFile").load(path)
        agg_exprs = ("count(*)", "min(path)", "sum(length)", "max(length)")
        file_count, *stats = (
            listing_df.filter("length > 0").selectExpr(*agg_exprs).first()
        )
        # Spark silently skips empty files when scanning, but its file index still lists them.
        if not file_count or file_count < len(listing_df._jdf.inputFiles()):
            raise ValueError(f"{path} holds an empty file, or none at all")
        return cls(*stats)

    def start(self, spark: SparkSession) -> str:
        """Read the beginning of the first file for format detection."""
        folder, _, name = self.first.rpartition("/")
        return (
            Folder(spark, folder)
            .read_start(name, _SNIFF_BYTES)
            .decode("utf-8-sig", errors="replace")
        )

    def any_is_large(self, spark: SparkSession) -> bool:
        """Return whether any file exceeds the maximum partition size."""
        return self.largest_bytes > get_conf_bytes(
            spark, "spark.sql.files.maxPartitionBytes"
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition rows from large unsplittable files to match the parallelism of a splittable read."""
        split_bytes = get_conf_bytes(
            df.sparkSession, "spark.sql.files.maxPartitionBytes"
        )
        if self.largest_bytes <= split_bytes:
            return df
        return df.repartition(
            math.ceil(self.total_bytes / split_bytes), *_POSITION_COLUMNS
        )


def _resolve_schema(
    column_names: Sequence[str], declared_schema: StructType
) -> StructType:
    """Build a schema for the source's columns, using declared types and defaulting to string."""
    types = {
        ROW_NO: LongType(),
        **{field.name: field.dataType for field in declared_schema},
    }
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in column_names]
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read CSV files that share a line separator and a header. The header defines column names and order.

    Records with too few fields are padded with nulls, unless they end in an unclosed quote. Such records, and
    those with too many fields, fail the read. ``options`` are passed to Spark's reader.
    """
    files = _Files.at(spark, path)
    options = {"header": "true", "escape": '"', "multiLine": "true", **options}
    is_multiline = str(options["multiLine"]).lower() == "true"
    if is_multiline:
        # The parser only preserves line endings inside quoted fields when lineSep is set explicitly.
        newline_match = re.search(r"\r\n?|\n", files.start(spark))
        options.setdefault("lineSep", newline_match[0] if newline_match else "\n")
    header = spark.read.options(**options).csv(path).columns
    if not header:
        raise ValueError(f"{path} has no header")
    reader = spark.read.schema(
        _resolve_schema(header, schema).add("_misfit", StringType())
    )
    df = reader.options(
        enforceSchema="false", columnNameOfCorruptRecord="_misfit", **options
    ).csv(path)

    separator = options.get("sep", options.get("delimiter", ","))
    quoted_field_pattern = literal(rf'(?<=^|\Q{separator}\E)"(?:[^"]++|"")*+"')
    fields = f"split(regexp_replace(_misfit, {quoted_field_pattern}, ''), {literal(rf'\Q{separator}\E')})"
    is_short = f"""size({fields}) < {len(header)} AND NOT exists({fields}, field -> startswith(field, '"'))"""
    # Reference all columns in the message so that every field is parsed regardless of column pruning.
    error_expr = f"raise_error('Malformed CSV record in ' || _file || ': ' || to_json(struct({column_list(header)})))"
    validated_df = df.selectExpr("*", *_SCAN_POSITION_EXPRS).filter(
        f"if(_misfit IS NULL OR {is_short}, true, {error_expr})"
    )
    return (
        files.spread(validated_df.drop("_misfit"))
        if is_multiline
        else validated_df.drop("_misfit")
    )


def read_json(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read JSON Lines, or JSON documents containing an array of records or a column-oriented object.

    The format is detected from the start of the first file unless the ``multiLine`` option is set. Large
    documents are split before parsing so that no task has to hold an entire document in memory.
    """
    files = _Files.at(spark, path)
    multi_line = options.pop("multiLine", None)
    is_jsonl = (
        _starts_with_record(files.start(spark))
        if multi_line is None
        else str(multi_line).lower() == "false"
    )
    if not is_jsonl and files.any_is_large(spark):
        fragments_df = spark.read.options(**options).text(path, lineSep=",")
        parts_df = _assemble_json_parts(
            fragments_df.selectExpr(
                "validate_utf8(value) AS text", *_SCAN_POSITION_EXPRS
            )
        )
        return _records_to_table(
            _parse_json_documents(parts_df, files, records_before="part"), schema
        )
    text_df = spark.read.options(**options).text(path, wholetext=not is_jsonl)
    text_df = text_df.selectExpr(
        f"{strip_byte_order_mark('validate_utf8(value)')} AS text",
        *_SCAN_POSITION_EXPRS,
    )
    return _records_to_table(
        (
            _parse_json_lines(text_df)
            if is_jsonl
            else _parse_json_documents(text_df, files)
        ),
        schema,
    )


def _starts_with_record(sample: str) -> bool:
    try:
        value = json.loads(sample.lstrip().partition("\n")[0])
    except ValueError:
        return False
    return isinstance(value, dict) and not all(
        isinstance(column, dict) for column in value.values()
    )


def _parse_json_lines(lines_df: DataFrame) -> DataFrame:
    lines_df, records = decode_json_array(
        lines_df.filter(r"text RLIKE r'\S'"), "'[' || text || ']'"
    )
    is_column_oriented = f"size({records}[0]) > 0 AND forall(map_values({records}[0]), value -> startswith(value, '{{'))"
    record_expr = f"CASE WHEN array_size({records}) = 1 THEN if({is_column_oriented}, NULL, {records}[0]) END"
    return lines_df.selectExpr(
        *_POSITION_COLUMNS,
        f"coalesce({record_expr}, raise_error('Malformed JSON line in ' || _file)) AS fields",
    )


def _with_json_nesting(fragments_df: DataFrame) -> DataFrame:
    """Add the nesting depths (``arrays``, ``objects``) and ``in_string`` state at the start of each fragment."""

    def count_char(text_expr: str, char: str) -> str:
        return f"(octet_length({text_expr}) - octet_length(replace({text_expr}, '{char}')))"

    stripped_df = fragments_df.selectExpr(
        "*", f"regexp_replace(text, {_JSON_ESCAPE}, '') AS bare"
    )
    quote_counts_df = materialize(
        stripped_df.selectExpr("*", count_char("bare", '"') + " AS quotes"),
        "json-pieces",
    )
    quote_counts_df = with_window_columns(
        quote_counts_df,
        ["_file"],
        _POSITION_COLUMNS[1:],
        all_quotes=running_sum("quotes"),
    )
    unquoted_expr = """array_join(filter(split(bare, '"'), (run, i) -> i % 2 = int(in_string)), '')"""
    flagged_df = quote_counts_df.selectExpr(
        "*", "(all_quotes - quotes) % 2 = 1 AS in_string"
    )
    depth_deltas_df = flagged_df.selectExpr(
        "*", f"{unquoted_expr} AS marks"
    ).selectExpr(
        *_POSITION_COLUMNS,
        "text",
        "in_string",
        f"{count_char('marks', '[')} - {count_char('marks', ']')} AS arrays",
        f"{count_char('marks', '{')} - {count_char('marks', '}')} AS objects",
    )
    depth_deltas_df = materialize(depth_deltas_df, "json-nesting")
    bracket_balance_df = depth_deltas_df.groupBy("_file").agg(
        *aliased_columns(closed="sum(arrays) = 0 AND sum(objects) = 0")
    )
    if unbalanced_row := bracket_balance_df.filter("NOT closed").first():
        raise ValueError(f"Malformed JSON in {unbalanced_row['_file']}")
    running_sums = {
        "all_arrays": running_sum("arrays"),
        "all_objects": running_sum("objects"),
    }
    return with_window_columns(
        depth_deltas_df, ["_file"], _POSITION_COLUMNS[1:], **running_sums
    ).selectExpr(
        *_POSITION_COLUMNS,
        "text",
        "in_string",
        "all_arrays - arrays AS arrays",
        "all_objects - objects AS objects",
    )


def _assemble_json_parts(fragments_df: DataFrame) -> DataFrame:
    """Reassemble comma-split fragments into one JSON document per record or cell, indexed from 0 by ``part``."""
    closing_expr = """CASE
        WHEN in_string THEN NULL
        WHEN arrays = 1 AND objects = 0 THEN ']'
        WHEN arrays = 0 AND objects IN (1, 2) THEN repeat('}', int(objects))
    END AS closer"""
    boundaries_df = materialize(
        _with_json_nesting(fragments_df).selectExpr(
            *_POSITION_COLUMNS, "text", closing_expr
        ),
        "json-cuts",
    )
    numbered_df = with_window_columns(
        boundaries_df,
        ["_file"],
        _POSITION_COLUMNS[1:],
        part=running_sum("int(closer IS NOT NULL)"),
    )
    text_expr = "array_join(sort_array(collect_list(struct(_split_start, _place, text))).text, ',')"
    assembled_df = numbered_df.groupBy("_file", "part").agg(
        *aliased_columns(text=text_expr, closer="max(closer)")
    )
    name_expr = (
        f"if(closer = '}}}}', NULL, regexp_extract(text, {_JSON_COLUMN_NAME})) AS name"
    )
    assembled_df = materialize(assembled_df.selectExpr("*", name_expr), "json-parts")
    parts_df = with_window_columns(
        assembled_df,
        ["_file"],
        ["part"],
        column_name=last_non_null("name"),
        closing=lead("closer"),
    )
    opening_expr = "CASE closer WHEN ']' THEN '[' WHEN '}' THEN '{' WHEN '}}' THEN '{' || column_name || ':{' END"
    document_expr = f"if(text RLIKE {_JSON_STRAY_COMMA}, NULL, concat_ws('', {opening_expr}, text, closing))"
    return parts_df.selectExpr(
        "_file", "0L AS _split_start", "part", f"{document_expr} AS text"
    )


def _parse_json_documents(
    documents_df: DataFrame, files: _Files, records_before: str = "0"
) -> DataFrame:
    """Parse JSON documents into one row per record, grouping column-oriented cells by their row index."""
    documents_df, records = decode_json_array(documents_df, "text")
    documents_df, columns = decode_json_columns(documents_df, "text")
    index_expr = f"if(bigint(cell.key) < {_ROWS_PER_TASK}, bigint(cell.key), raise_error('Huge row label in ' || _file))"
    cells_expr = f"transform(map_entries(column.value), cell -> struct({index_expr}, map(column.key, cell.value), false))"
    position_expr = f"bigint({records_before} + place)"
    entries_expr = f"""cast(coalesce(
        transform({records}, (record, place) -> struct({position_expr} AS col1, record AS col2, true AS col3)),
        flatten(transform(map_entries({columns}), column -> {cells_expr})),
        raise_error('Malformed JSON in ' || _file)
    ) AS array<struct<_place: bigint, fields: map<string, string>, is_whole: boolean>>)"""
    entries_df = materialize(
        files.spread(
            documents_df.selectExpr("_file", "_split_start", f"inline({entries_expr})")
        ),
        "json",
    )
    grouped_cells = entries_df.filter("NOT is_whole").groupBy(*_POSITION_COLUMNS)
    assembled_df = grouped_cells.agg(
        *aliased_columns(
            fields="map_from_entries(collect_list(map_entries(fields)[0]))"
        )
    )
    return entries_df.filter("is_whole").drop("is_whole").unionByName(assembled_df)


def read_xml(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read XML files where each child of the root is a record whose attributes and child elements are columns.

    The ``rowTag`` option selects children by tag name; the read fails if a root has children but none match.
    Large files are streamed to the parser in small chunks, so they do not need to fit in memory.
    """
    files = _Files.at(spark, path)
    row_tag = options.pop("rowTag", None)

    # Nested functions are serialized with the tasks, so executors do not need to import this package.
    def iter_events(
        chunks: Iterable[bytes],
    ) -> Iterator[tuple[str, ElementTree.Element]]:
        parser = ElementTree.XMLPullParser(("start", "end"))
        for index, chunk in enumerate(chunks):
            if index:
                parser.feed(b"<")
            for offset in range(0, len(chunk), _XML_FEED_BYTES):
                parser.feed(chunk[offset : offset + _XML_FEED_BYTES])
                yield from parser.read_events()
        parser.close()
        yield from parser.read_events()

    def iter_records(chunks: Iterable[bytes]) -> Iterator[list[tuple[str, str]]]:
        open_elements = []
        child_count = 0
        record_count = 0
        for event, element in iter_events(chunks):
            if event == "start":
                open_elements.append(element)
                continue
            open_elements.pop()
            if len(open_elements) == 1:
                child_count += 1
                if row_tag in (None, element.tag.rpartition("}")[2]):
                    record_count += 1
                    fields = [
                        *element.items(),
                        *((child.tag, "".join(child.itertext())) for child in element),
                    ]
                    yield list(
                        {
                            name.rpartition("}")[2]: value
                            for name, value in reversed(fields)
                        }.items()
                    )
                open_elements[0].remove(element)
        if child_count and not record_count:
            raise ValueError(
                f"None of the {child_count} children of the root is a {row_tag}"
            )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for file, chunks in groupby(rows, lambda row: row["_file"]):
            try:
                for records in batched(
                    enumerate(iter_records(row["content"] for row in chunks)),
                    _XML_BATCH_RECORDS,
                ):
                    indices, fields = zip(*records)
                    position_arrays = [
                        [file] * len(indices),
                        [0] * len(indices),
                        indices,
                    ]
                    yield pa.record_batch(
                        [
                            *position_arrays,
                            pa.array(fields, pa.map_("string", "string")),
                        ],
                        [*_POSITION_COLUMNS, "fields"],
                    )
            except (ElementTree.ParseError, ValueError) as error:
                raise ValueError(f"Malformed XML in {file}: {error}") from None

    reader = spark.read.options(**options)
    if files.any_is_large(spark):
        content_df = _assemble_xml_chunks(reader.text(path, lineSep="<"))
    else:
        content_df = (
            reader.format("binaryFile")
            .load(path)
            .selectExpr("content", _SPLIT_EXPRS[0])
        )
    parsed_df = content_df.mapInArrow(
        parse_batches,
        "_file string, _split_start long, _place long, fields map<string, string>",
    )
    return _records_to_table(materialize(files.spread(parsed_df), "xml"), schema)


def _assemble_xml_chunks(tags_df: DataFrame) -> DataFrame:
    """Group each file's tags into ordered binary ``content`` chunks, omitting the ``<`` between chunks."""
    indexed_df = tags_df.selectExpr("value", *_SCAN_POSITION_EXPRS).selectExpr(
        "*", f"_place DIV {_XML_CHUNK_TAGS} AS chunk"
    )
    content_expr = (
        "binary(array_join(sort_array(collect_list(struct(_place, value))).value, '<'))"
    )
    chunk_keys = ("_file", "_split_start", "chunk")
    return (
        indexed_df.groupBy(*chunk_keys)
        .agg(*aliased_columns(content=content_expr))
        .repartition("_file")
        .sortWithinPartitions(*chunk_keys)
    )


def _records_to_table(records_df: DataFrame, declared_schema: StructType) -> DataFrame:
    """Expand the ``fields`` map into columns, declared ones first. Use the declared schema for empty input."""
    field_names = {
        name
        for (name,) in records_df.selectExpr("explode_outer(map_keys(fields))")
        .distinct()
        .take(MAX_COLUMNS + 1)
    }
    if len(field_names) > MAX_COLUMNS:
        raise ValueError(
            f"The records have more than {MAX_COLUMNS} different field names"
        )
    declared_names = [
        name for name in declared_schema.names if name in field_names or not field_names
    ]
    schema = _resolve_schema(
        [*declared_names, *sorted(field_names - {None, *declared_names})],
        declared_schema,
    )
    column_exprs = (
        f"cast(fields[{literal(f.name)}] AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
        for f in schema
    )
    return records_df.selectExpr(*column_exprs, *_POSITION_COLUMNS)


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read all columns from Parquet files, casting those in ``schema`` to their declared types."""
    df = spark.read.options(**options).parquet(path)
    types = {
        **dict(df.dtypes),
        **{field.name: field.dataType.simpleString() for field in schema},
    }
    return df.selectExpr(
        *(f"cast({quoted(c)} AS {types[c]}) AS {quoted(c)}" for c in df.columns),
        *_SCAN_POSITION_EXPRS,
    )


def tokens_to_null(df: DataFrame, tokens: Sequence[str]) -> DataFrame:
    """Replace missing-value tokens with null in every string column."""
    return df.selectExpr(
        *(
            (
                f"{null_if_token(quoted(name), tokens)} AS {quoted(name)}"
                if dtype == "string"
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )


def with_row_numbers(df: DataFrame, path: str) -> DataFrame:
    """Add a ``row_no`` to rows just read from ``path``, ordered by file name and then position in the file.

    An existing ``row_no`` is preserved. Numbers are not consecutive: every possible split gets its own range,
    derived from file sizes alone, which avoids a sort or a second pass over the data.
    """
    if ROW_NO in df.columns:
        return df.drop(*_POSITION_COLUMNS)
    spark = df.sparkSession
    split_sizes = [
        get_conf_bytes(spark, f"spark.sql.files.{name}")
        for name in ("maxPartitionBytes", "openCostInBytes")
    ]
    min_split_bytes = max(1, min(split_sizes))
    files_df = spark.read.format("binaryFile").load(path)
    files_df = files_df.selectExpr(
        _SPLIT_EXPRS[0], f"length DIV {min_split_bytes} + 1 AS splits"
    )
    offsets_df = with_window_columns(
        files_df, [], ["_file"], so_far=running_sum("splits")
    )
    offsets_df = materialize(
        offsets_df.selectExpr("_file", "so_far - splits AS _first_split"), "file-starts"
    )
    split_index_expr = f"_first_split + _split_start DIV {min_split_bytes}"
    return lookup(df, offsets_df, "_file", spread_by=["_place"]).selectExpr(
        f"({split_index_expr}) * {_ROWS_PER_TASK} + _place AS {ROW_NO}",
        *(quoted(name) for name in df.columns if name not in _POSITION_COLUMNS),
    )
