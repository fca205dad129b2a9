"""Fill date gaps in daily metrics, so that row-based windows correspond to calendar days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from martwright.functions.expressions import column_list, quoted


def fill_missing_days(
    daily: DataFrame, date_column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return a row per group for every day in the table's date range. Added rows have null metrics.

    ``daily`` must have at most one row per group and day, so the date range bounds each window partition.
    With ``group_by``, it is scanned a second time to find the overall date range.
    """
    window_spec = f"{f'PARTITION BY {column_list(group_by)} ' if group_by else ''}ORDER BY {date_column}"
    df = daily
    first_day = date_column
    last_day = date_column
    if group_by:
        df = daily.withColumn(
            "_span",
            daily.selectExpr(
                f"struct(min({date_column}) AS first, max({date_column}) AS last)"
            ).scalar(),
        )
        first_day, last_day = "_span.first", "_span.last"
    date_ranges = df.selectExpr(
        "*",
        f"if(lag({date_column}) OVER ({window_spec}) IS NULL, {first_day}, {date_column}) AS _from",
        f"coalesce(date_sub(lead({date_column}) OVER ({window_spec}), 1), {last_day}) AS _until",
    )
    metrics = [
        quoted(name) for name in daily.columns if name not in (date_column, *group_by)
    ]
    return date_ranges.selectExpr(
        "*", "explode(sequence(unix_date(_from), unix_date(_until))) AS _day"
    ).selectExpr(
        *map(quoted, group_by),
        f"date_from_unix_date(_day) AS {date_column}",
        *(
            f"if(_day = unix_date({date_column}), {metric}, NULL) AS {metric}"
            for metric in metrics
        ),
    )
