"""Generic DataFrame operators. They take column names as arguments and contain no marketplace-specific logic."""

# A row's position in its source: unique, non-null, possibly with gaps. It defines "first" and "last",
# because DataFrames are unordered.
ROW_NO = "row_no"
