"""Fuzzy matching of names against a reference table by edit distance, without a cross join.

Each known name is split into ``max_edits + 1`` segments, so any name within that edit distance contains at
least one segment unchanged, at nearly the same offset (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). An
equi-join on the segments finds every match, and the distance is computed only for those candidate pairs.
"""

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import udf

from martwright.functions.expressions import aliased_columns
from martwright.operators.joins import lookup
from martwright.session import run_concurrently
from martwright.storage.scratch import materialize


def normalize_text(column: str) -> Column:
    """NFD-normalize, strip combining marks and lowercase. Uses a UDF as Spark has no Unicode normalization."""

    def normalize(text: str | None) -> str | None:
        if text is None:
            return None
        return "".join(
            c
            for c in unicodedata.normalize("NFD", text)
            if unicodedata.category(c)[0] != "M"
        ).lower()

    return udf(normalize, "string", useArrow=True)(column)


def fuzzy_match_names(
    df: DataFrame,
    name_col: str,
    known_df: DataFrame,
    within: Sequence[str],
    max_edits: int = 2,
) -> DataFrame:
    """Add the ``known_name`` closest to each distinct row's ``name_col``, and its ``edit_distance``.

    Candidates must match on the blocking columns ``within``. Names are compared after :func:`normalize_text`,
    and ties go to the known name that sorts first. Both columns are null if the name is empty or has no match
    within ``max_edits``.
    """
    source_df, reference_df = run_concurrently(
        df.sparkSession,
        lambda: materialize(df.withColumn("_text", normalize_text(name_col)), "names"),
        lambda: materialize(
            known_df.distinct().withColumn("_known_text", normalize_text("known_name")),
            "known-names",
        ),
    )
    num_segments = max_edits + 1
    start = f"(_piece_no * _length DIV {num_segments})"
    end = f"((_piece_no + 1) * _length DIV {num_segments})"

    index = reference_df.selectExpr(
        "*",
        "length(_known_text) AS _length",
        f"explode(sequence(0, {max_edits})) AS _piece_no",
    )
    index = index.selectExpr(
        "*", f"substring(_known_text, {start} + 1, {end} - {start}) AS _piece"
    )
    probes = source_df.selectExpr(
        "*",
        f"inline({_segment_offsets_expr(max_edits)}) AS (_longer_by, _piece_no, _shift)",
    )
    probes = probes.selectExpr("*", "length(_text) - _longer_by AS _length")
    segment = f"if({name_col} != '' AND {start} + _shift >= 0, substring(_text, {start} + _shift + 1, {end} - {start}), NULL)"
    probes = probes.selectExpr("*", f"{segment} AS _piece")

    candidates = lookup(
        probes, index, [*within, "_length", "_piece_no", "_piece"], spread_by=df.columns
    )
    return (
        candidates.selectExpr("*", "levenshtein(_text, _known_text) AS edit_distance")
        .groupBy(df.columns)
        .agg(
            *aliased_columns(
                best=f"min(struct(edit_distance, known_name)) FILTER (WHERE edit_distance <= {max_edits})"
            )
        )
        .select(*df.columns, "best.known_name", "best.edit_distance")
    )


def _segment_offsets_expr(max_edits: int) -> str:
    """Build a SQL array of the (length difference, segment index, shift) combinations to probe.

    The number of edits on either side of an unchanged segment is bounded by the number of segments on that side.
    """
    offsets = range(-max_edits, max_edits + 1)
    combinations = (
        f"struct({length_diff}, {segment_idx}, {shift})"
        for length_diff in offsets
        for segment_idx in range(max_edits + 1)
        for shift in offsets
        if abs(shift) <= segment_idx
        and abs(length_diff - shift) <= max_edits - segment_idx
    )
    return f"array({', '.join(combinations)})"
