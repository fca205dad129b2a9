import random
from datetime import datetime, timedelta

import pytest

from tests.support import start_session


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[tuple]]:
    """Generate a small synthetic marketplace dataset with deliberate skew and data quality issues.

    One hot key each for customer, order, product, seller and zip prefix accounts for about a third of the
    referencing rows. The data includes null, blank, padded and malformed values, and duplicate rows and keys.
    """
    rng = random.Random(7)

    def make_skewed_key(prefix: str, count: int) -> str:
        return f"{prefix}{0 if rng.random() < 0.33 else rng.randrange(count + 2)}"

    def make_datetime() -> datetime:
        return datetime(2024, 9, 1) + timedelta(hours=6 * rng.randrange(240))

    def make_timestamp() -> str:
        return rng.choice(
            [str(make_datetime())] * 7
            + [
                make_datetime().isoformat() + ".25",
                str(make_datetime().date()),
                "2024-02-30",
            ]
        )

    def make_amount() -> str:
        return rng.choice(
            [f"{rng.randrange(1, 9000) / 100}"] * 6 + ["12.345", "-5", "1e2", "12,50"]
        )

    def make_location() -> tuple:
        city = rng.choice(
            [
                "são luís",
                "Sao Luis",
                "sao luiz",
                "são luís",
                "belém",
                "belem\u200b",
                "x",
            ]
        )
        return make_skewed_key("100", 6), city, rng.choice(["AA", "AA", "BB", "aa"])

    def make_order(order_id: str) -> tuple:
        status = rng.choice(
            ["delivered", "delivered", "shipped", "canceled", "Delivered"]
        )
        return (
            order_id,
            make_skewed_key("c", 20),
            status,
            make_timestamp(),
            make_timestamp(),
            make_timestamp(),
            make_timestamp(),
            make_timestamp(),
        )

    def maybe_corrupt(value: object) -> object:
        sample = rng.random()
        if sample < 0.04:
            return None
        if sample < 0.12 and isinstance(value, str):
            return rng.choice([f" {value}", f"{value}\xa0", f"\t{value}\n", ""])
        return value

    def make_table(count: int, make_row) -> list[tuple]:
        rows = [
            tuple(map(maybe_corrupt, make_row(index)))
            for index in [*range(count), *range(0, count, 4)]
        ]
        rows += rng.choices(rows, k=count // 5)
        rng.shuffle(rows)
        return rows

    def make_geolocation(_: int) -> tuple:
        zip_prefix, city, state = make_location()
        lat = rng.choice([f"{-23 + rng.random():.3f}"] * 8 + ["123.4", "north"])
        return (
            f"0{zip_prefix}",
            lat,
            f"{-46 + rng.random() + int(zip_prefix[-1]) / 4:.3f}",
            city,
            state,
        )

    return {
        "customers": make_table(
            20, lambda n: (f"c{n}", f"u{rng.randrange(40)}", *make_location())
        ),
        "sellers": make_table(8, lambda n: (f"s{n}", *make_location())),
        "geolocation": make_table(80, make_geolocation),
        "orders": make_table(60, lambda n: make_order(f"o{n}")),
        "order_items": make_table(
            200,
            lambda n: (
                make_skewed_key("o", 60),
                str(n % 3),
                make_skewed_key("p", 50),
                make_skewed_key("s", 8),
                make_timestamp(),
                make_amount(),
                make_amount(),
            ),
        ),
        "products": make_table(
            50,
            lambda n: (
                f"p{n}",
                make_skewed_key("kind", 4),
                *(make_amount() for _ in range(7)),
            ),
        ),
        "translation": make_table(4, lambda n: (f"kind{n}", f"name{rng.randrange(9)}")),
        "payments": make_table(
            50,
            lambda n: (
                f"o{rng.randrange(64)}",
                n % 2,
                rng.choice(["voucher", "Voucher"]),
                n % 4,
                make_amount(),
            ),
        ),
        "reviews": make_table(
            50,
            lambda n: (
                f"r{n}",
                make_skewed_key("o1", 8),
                rng.choice([*"112345", "4/5", "10"]),
                "hm",
                'a,\r\n"b"',
                make_timestamp(),
                make_timestamp(),
            ),
        ),
        "customer_updates": make_table(
            60,
            lambda _: (
                make_skewed_key("c", 24),
                f"u{rng.randrange(99)}",
                *make_location(),
                make_datetime(),
            ),
        ),
        "order_updates": make_table(
            80, lambda _: (*make_order(make_skewed_key("o", 66)), make_datetime())
        ),
    }
