"""Aggregate expressions that are deterministic regardless of partitioning."""


def total(amount: str) -> str:
    """Return the exact decimal sum of a monetary amount, or 0 if there are no non-null values."""
    return f"cast(coalesce(sum({amount}), 0) AS decimal(38,2))"


def true_ratio(condition: str) -> str:
    """Return the fraction of non-null ``condition`` values that are true, or null if there are no non-null values."""
    return f"try_divide(count_if({condition}), count({condition}))"
