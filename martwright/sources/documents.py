"""Parsers for CSV, JSON and XML documents stored in a string column, one row per file.

Spark's file readers expect one schema per directory and handle errors per record. Source files each have
their own header and are accepted or rejected as a whole, so they are parsed as column values here:
CSV and JSON with built-in expressions, XML with the standard library's parser.

Every format yields the same struct, or null for a malformed document: ``column_names`` as spelled in the
file, and ``records``, each with its ``record_no``, its standardized ``names`` and its ``values``.
"""

from collections.abc import Sequence
from xml.etree import ElementTree

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, udf

from martwright.functions.expressions import literal, quoted
from martwright.functions.text import NULL_TOKENS, null_if_token, to_standard_name

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_CSV_RECORD = rf"{_CSV_FIELD}(?:,{_CSV_FIELD})*+"
_CSV_DOCUMENT = literal(rf"\A(?:{_CSV_RECORD}\r?\n)*+\z")
_NEXT_CSV_RECORD = literal(rf"\G({_CSV_RECORD})\r?\n")
_NEXT_CSV_FIELD = literal(rf"\G({_CSV_FIELD}),")
_BYTE_ORDER_MARK = literal("\N{BYTE ORDER MARK}")

_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
_END_SENTINEL = "end of the delivered document"
_ROW_LABEL = literal(r"\A(?:0|[1-9]\d{0,17})\z")


def _record_struct_expr(record_no: str, names: str, values: str) -> str:
    return f"named_struct('record_no', bigint({record_no}), 'names', {names}, 'values', {values})"


def _document_struct_expr(column_names: str, records: str) -> str:
    return f"named_struct('column_names', {column_names}, 'records', {records})"


def _standard_names_expr(names: str) -> str:
    return f"transform({names}, name -> {to_standard_name('name')})"


def with_non_inlined_column(df: DataFrame, expression: str, name: str) -> DataFrame:
    """Add a column that is evaluated once per row.

    Catalyst would inline a plain projection into the filters and lambdas that use it, reparsing the
    whole document for each record. Wrapping the expression in a generator prevents this.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")


def strip_byte_order_mark(text: str) -> str:
    return f"if(startswith({text}, {_BYTE_ORDER_MARK}), substring({text}, 2), {text})"


def _parse_csv(
    files: DataFrame, text: str, null_tokens: Sequence[str]
) -> tuple[DataFrame, str]:
    """Parse CSV. A file is malformed if it has no header, an unclosed quote or a record with extra fields."""
    lines = f"array_remove(regexp_extract_all(_csv, {_NEXT_CSV_RECORD}), '')"
    unquoted = """if(startswith(field, '"'), replace(substring(field, 2, length(field) - 2), '""', '"'), field)"""
    fields = f"transform(regexp_extract_all(line || ',', {_NEXT_CSV_FIELD}), field -> {unquoted})"

    files = with_non_inlined_column(
        files, f"{strip_byte_order_mark(text)} || '\\n'", "_csv"
    )
    split_lines = f"transform({lines}, line -> {fields})"
    files = with_non_inlined_column(
        files, f"if(_csv RLIKE {_CSV_DOCUMENT}, {split_lines}, NULL)", "_lines"
    )
    files = with_non_inlined_column(
        files, _standard_names_expr("get(_lines, 0)"), "_header"
    )

    values = f"transform(line, value -> {null_if_token('value', null_tokens)})"
    records = f"transform(slice(_lines, 2, size(_lines)), (line, i) -> {_record_struct_expr('i + 1', '_header', values)})"
    well_formed = (
        "_header IS NOT NULL AND forall(_lines, line -> size(line) <= size(_header))"
    )
    return (
        files,
        f"if({well_formed}, {_document_struct_expr('get(_lines, 0)', records)}, NULL)",
    )


def _json_with_sentinel_expr(
    text: str, opening_char: str, schema: str, sentinel: str
) -> str:
    """Build an expression that parses JSON with a sentinel appended, since ``from_json`` ignores trailing content."""
    start_pattern = literal(rf"\A\s*+\{opening_char}")
    wrapped_json = f"'[' || {text} || ',{sentinel}]'"
    return f"from_json(if(({text}) RLIKE {start_pattern}, {wrapped_json}, NULL), 'array<{schema}>', {_STRICT_JSON})"


def _parse_json(
    files: DataFrame, text: str, null_tokens: Sequence[str]
) -> tuple[DataFrame, str]:
    """Parse record- or column-oriented JSON. ``null_tokens`` is ignored because JSON has a native null."""
    files, record_oriented = _parse_json_records(files, text)
    files, column_oriented = _parse_json_columns(files, text)
    return files, f"coalesce({record_oriented}, {column_oriented})"


def decode_json_array(files: DataFrame, text: str) -> tuple[DataFrame, str]:
    """Decode a JSON array of records into string maps, or null for any other input."""
    sentinel = f'[{{"{_END_SENTINEL}":""}}]'
    files = with_non_inlined_column(
        files,
        _json_with_sentinel_expr(text, "[", "array<map<string,string>>", sentinel),
        "_array",
    )
    well_formed = (
        f"size(_array) = 2 AND get(_array[1], 0)['{_END_SENTINEL}'] IS NOT NULL"
        " AND forall(_array[0], record -> record IS NOT NULL)"
    )
    return (
        with_non_inlined_column(
            files, f"if({well_formed}, _array[0], NULL)", "_records"
        ),
        "_records",
    )


def decode_json_columns(files: DataFrame, text: str) -> tuple[DataFrame, str]:
    """Decode column-oriented JSON into a map of row labels to strings per column, or null for any other input."""
    sentinel = f'{{"{_END_SENTINEL}":{{}}}}'
    files = with_non_inlined_column(
        files,
        _json_with_sentinel_expr(text, "{", "map<string,map<string,string>>", sentinel),
        "_object",
    )
    well_formed = (
        f"size(_object) = 2 AND _object[1]['{_END_SENTINEL}'] IS NOT NULL AND forall(map_values(_object[0]),"
        f" cells -> cells IS NOT NULL AND forall(map_keys(cells), label -> label RLIKE {_ROW_LABEL}))"
    )
    return (
        with_non_inlined_column(
            files, f"if({well_formed}, _object[0], NULL)", "_columns"
        ),
        "_columns",
    )


def _parse_json_records(files: DataFrame, text: str) -> tuple[DataFrame, str]:
    files, record_maps = decode_json_array(files, text)
    record = _record_struct_expr(
        "i + 1", _standard_names_expr("map_keys(record)"), "map_values(record)"
    )
    column_names = (
        f"array_distinct(flatten(transform({record_maps}, record -> map_keys(record))))"
    )
    records = f"transform({record_maps}, (record, i) -> {record})"
    return (
        files,
        f"if({record_maps} IS NOT NULL, {_document_struct_expr(column_names, records)}, NULL)",
    )


def _parse_json_columns(files: DataFrame, text: str) -> tuple[DataFrame, str]:
    """Parse column-oriented JSON, sorting cells by row label so each record is one contiguous run of cells."""
    files, columns = decode_json_columns(files, text)
    cell = "named_struct('label', bigint(cell.key), 'column_no', i, 'name', entry.key, 'value', cell.value)"
    cells = f"transform(map_entries({columns}), (entry, i) -> transform(map_entries(entry.value), cell -> {cell}))"
    files = with_non_inlined_column(files, f"sort_array(flatten({cells}))", "_cells")
    run_start = "if(cell.label <=> get(_cells, i - 1).label, NULL, i)"
    files = with_non_inlined_column(
        files, f"array_compact(transform(_cells, (cell, i) -> {run_start}))", "_starts"
    )

    # Index cells individually, because slice copies the whole array for every run.
    run_end = "coalesce(get(_starts, i + 1), size(_cells)) - 1"
    runs = f"transform(_starts, (start, i) -> transform(sequence(start, {run_end}), at -> _cells[at]))"
    records = f"transform({runs}, run -> {_record_struct_expr('run[0].label + 1', _standard_names_expr('run.name'), 'run.value')})"
    return (
        files,
        f"if(_cells IS NOT NULL, {_document_struct_expr(f'map_keys({columns})', records)}, NULL)",
    )


def _parse_xml(
    files: DataFrame, text: str, null_tokens: Sequence[str]
) -> tuple[DataFrame, str]:
    """Parse each child of the XML root as a record, with its attributes and child elements as columns."""

    # A nested function is pickled by value, so executors do not need to import this package.
    def extract_records(document: str | None) -> list[list[tuple[str, str]]] | None:
        if not document:
            return None
        try:
            root = ElementTree.fromstring(document)
        except ElementTree.ParseError:
            return None
        fields = (
            [
                *record.items(),
                *((child.tag, "".join(child.itertext())) for child in record),
            ]
            for record in root
        )
        return [
            [(name.rpartition("}")[2], value) for name, value in record]
            for record in fields
        ]

    parse_udf = udf(
        extract_records,
        "array<array<struct<name: string, value: string>>>",
        useArrow=True,
    )
    files = files.withColumn("_elements", parse_udf(expr(text)))
    values = f"transform(record.value, value -> {null_if_token('value', null_tokens)})"
    records = f"transform(_elements, (record, i) -> {_record_struct_expr('i + 1', _standard_names_expr('record.name'), values)})"
    column_names = "array_distinct(flatten(_elements).name)"
    return (
        files,
        f"if(_elements IS NOT NULL, {_document_struct_expr(column_names, records)}, NULL)",
    )


_PARSERS = {"csv": _parse_csv, "json": _parse_json, "xml": _parse_xml}
FORMATS = tuple(_PARSERS)


def parse_documents(
    files: DataFrame,
    formats: Sequence[str] = FORMATS,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Parse each file's ``content`` by its ``file_format``, adding ``status``, ``column_names`` and ``records``.

    The status is ``ok``, ``malformed``, or ``unsupported`` for a format not in ``formats``. Only an
    ``ok`` file has columns and records. All formats are parsed in one pass, without a shuffle.
    """
    parsed, document_exprs = files, []
    for file_format in formats:
        parsed, document_expr = _PARSERS[file_format](
            parsed, f"if(file_format = '{file_format}', content, NULL)", null_tokens
        )
        document_exprs.append(document_expr)
    return with_non_inlined_column(
        parsed, f"coalesce({', '.join(document_exprs)})", "_document"
    ).selectExpr(
        *map(quoted, files.columns),
        f"""CASE
            WHEN _document IS NOT NULL THEN 'ok'
            WHEN file_format IN ({", ".join(map(literal, formats))}) THEN 'malformed'
            ELSE 'unsupported'
        END AS status""",
        "_document.*",
    )


def field(name: str) -> str:
    """Build an expression for a record's first field with this standardized name; null if the field is missing."""
    return f"get(values, int(array_position(names, {literal(name)})) - 1) AS {quoted(name)}"


def explode_records(
    parsed: DataFrame, file_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per record, with ``file_columns``, ``record_no`` and the requested ``columns`` as strings."""
    return parsed.selectExpr(*file_columns, "inline(records)").selectExpr(
        *file_columns, "record_no", *map(field, columns)
    )
