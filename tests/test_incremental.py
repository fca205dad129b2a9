"""Check that merges produce the same table regardless of update batching, ordering or replay."""

from datetime import datetime

import pytest

from martwright.datasets import CUSTOMER_UPDATES, CUSTOMERS
from martwright.incremental.merges import HistoryTable
from martwright.incremental.queries import fact_sales_incremental
from martwright.storage import tables
from tests.support import assert_rows, make_df, rows_of


def test_late_arriving_update_turns_noop_update_into_new_version(spark, tmp_path):
    february = datetime(2024, 2, 1)
    march = datetime(2024, 3, 1)
    history = HistoryTable(spark, str(tmp_path), CUSTOMER_UPDATES, ["customer_city"])
    history.start(make_df(spark, CUSTOMERS.schema, [(1, "c", "u", "1", "home", "AA")]))
    history.merge(
        make_df(
            spark, CUSTOMER_UPDATES.schema, [(1, "c", "u", "2", "home", "AA", march)]
        )
    )
    assert_rows(history.read(), [("c", 1, "home", None, None, True)])

    history.merge(
        make_df(
            spark,
            CUSTOMER_UPDATES.schema,
            [(2, " c", "u", "3", "away", "AA", february)],
        )
    )
    assert_rows(
        history.read(),
        [
            ("c", 1, "home", None, february, False),
            ("c", 2, "away", february, march, False),
            ("c", 3, "home", march, None, True),
        ],
    )
