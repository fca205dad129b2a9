"""Data quality checks for duplicate rows, missing required values and duplicate keys.

Checks run on raw values, before any cleaning. They are applied in that order, each only to the rows that
passed the previous check.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from martwright.functions.expressions import aliased_columns, quoted
from martwright.operators import ROW_NO
from martwright.operators.dedup import deduplicate_rows, first_per_key
from martwright.operators.joins import split_by_keys
from martwright.operators.lineage import without_lineage
from martwright.operators.skew import group_hash, is_small
from martwright.storage.scratch import materialize

# Reject reasons as recorded in quarantine, in the order the checks run.
REASON_DUPLICATE_ROW = "duplicates"
REASON_MISSING_VALUE = "nulls"
REASON_DUPLICATE_KEY = "duplicate_pk"

VALIDATION_COLUMNS = ("reject_reason", "kept")


def is_complete(df: DataFrame, required: Sequence[str]) -> str:
    """Build a SQL predicate that no required value is null or NaN. Columns missing from ``df`` are skipped."""
    checks = [
        (
            f"nanvl({quoted(name)}, NULL) IS NOT NULL"
            if dtype in ("float", "double")
            else f"{quoted(name)} IS NOT NULL"
        )
        for name, dtype in df.dtypes
        if name in required
    ]
    return f"({' AND '.join(checks) or 'true'})"


def get_valid_rows(
    df: DataFrame, required: Sequence[str], key: str | None = None
) -> DataFrame:
    """Return the rows :func:`with_validation_results` keeps, in one shuffle. Use when rejects are not needed."""
    complete_df = df.filter(is_complete(df, required))
    # The first row per key cannot duplicate an earlier row, so keyed tables need no full-row deduplication.
    return first_per_key(complete_df, [key]) if key else deduplicate_rows(complete_df)


def get_valid_rows_two_pass(
    df: DataFrame, required: Sequence[str], key: str | None = None
) -> DataFrame:
    """Apply :func:`get_valid_rows` to a materialized table, using a first pass to find duplicate hashes.

    A row with a unique hash cannot be a duplicate. Each evaluation of the result therefore shuffles only the
    candidate duplicates, which are still compared by value.
    """
    if is_small(df):
        return get_valid_rows(df, required, key)
    dedup_cols = [key] if key else [name for name in df.columns if name != ROW_NO]
    hashed_df = df.filter(is_complete(df, required)).selectExpr(
        "*", f"{group_hash(dedup_cols)} AS _hash"
    )
    duplicate_hashes = (
        hashed_df.groupBy("_hash")
        .agg(*aliased_columns(uses="count(*)"))
        .filter("uses > 1")
        .select("_hash")
    )
    candidates_df, unique_df = split_by_keys(
        hashed_df, materialize(duplicate_hashes, "repeated-hashes")
    )
    return unique_df.drop("_hash").unionByName(
        get_valid_rows(candidates_df.drop("_hash"), required, key)
    )


def with_validation_results(
    df: DataFrame, required: Sequence[str], key: str | None = None
) -> DataFrame:
    """Add ``reject_reason`` and ``kept`` to every row.

    The two are independent: all rows with a duplicate key are rejected, so that they can be compared, but the
    first of them is also kept.

    Rows and keys are deduplicated by aggregation, and the results are joined back on the unique row number.
    This avoids sending all duplicates of a row or key to a single task, however many there are.
    """
    complete_expr = is_complete(df, required)
    deduped_df = deduplicate_rows(without_lineage(df))
    # Check completeness before the join so data columns are not shuffled when only the results are selected.
    validated_df = df.selectExpr("*", f"{complete_expr} AS _complete")
    validated_df = validated_df.join(
        deduped_df.selectExpr(ROW_NO, "true AS _first_copy"), ROW_NO, "left"
    )
    if key:
        # Exclude incomplete rows inside the aggregate so both uses of the deduplicated rows share one shuffle.
        # A separate filter would be pushed down to the scan and prevent that reuse.
        key_stats = deduped_df.groupBy(quoted(key)).agg(
            *aliased_columns(
                _owner=f"min({ROW_NO}) FILTER (WHERE {complete_expr})",
                _key_rows=f"count_if({complete_expr})",
            )
        )
        validated_df = validated_df.join(
            key_stats.selectExpr(f"_owner AS {ROW_NO}", "_key_rows"), ROW_NO, "left"
        )
    else:
        validated_df = validated_df.selectExpr(
            "*", "if(_first_copy AND _complete, 1, NULL) AS _key_rows"
        )
    return validated_df.selectExpr(
        *map(quoted, df.columns),
        f"""CASE
            WHEN _first_copy IS NULL THEN '{REASON_DUPLICATE_ROW}'
            WHEN NOT _complete THEN '{REASON_MISSING_VALUE}'
            WHEN _key_rows IS DISTINCT FROM 1 THEN '{REASON_DUPLICATE_KEY}'
        END AS reject_reason""",
        "_key_rows IS NOT NULL AS kept",
    )


def get_kept_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("kept").drop(*VALIDATION_COLUMNS)


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reject_reason IS NOT NULL")


def build_rejection_index(validated_df: DataFrame) -> DataFrame:
    """Return the row numbers and validation results of rejected rows. Only these need storing with the table."""
    return get_rejected_rows(validated_df).select(ROW_NO, *VALIDATION_COLUMNS)


def join_rejections(df: DataFrame, rejections: DataFrame) -> DataFrame:
    return df.join(rejections, ROW_NO)


def apply_rejections(df: DataFrame, rejections: DataFrame) -> DataFrame:
    return df.join(rejections.filter("NOT kept"), ROW_NO, "anti")
