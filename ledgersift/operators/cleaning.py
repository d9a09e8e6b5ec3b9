"""Row-level cleaning transformations used to build the silver tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, greatest, least, lit, trim, when
from pyspark.sql.types import DecimalType

# One @ with text before it, then a dot with text on both sides. Possessive quantifiers prevent backtracking.
_EMAIL_PATTERN = r"\A[^@]++@[^@][^@.]*+\.[^@]++\z"


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Keep the first `n` rows per key, ranked by `order_by`.

    Spark applies the rank limit both before and after the shuffle, so a hot key shuffles at most
    `n` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")


def dedup_latest(
    df: DataFrame, keys: Sequence[str], order_by: str, tiebreak: str
) -> DataFrame:
    """Keep the row with the latest `order_by` per key; ties go to the smallest `tiebreak`."""
    return top_n_per_key(df, keys, [desc(order_by), asc(tiebreak)])


def dedup_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key, assuming that rows with the same key are identical."""
    return df.dropDuplicates(list(keys))


def is_valid_email(column: str) -> Column:
    """Check whether the column holds a well-formed email address. The result is never null."""
    return col(column).isNotNull() & col(column).rlike(_EMAIL_PATTERN)


def validate_email(df: DataFrame, column: str = "email") -> DataFrame:
    """Keep the rows with a well-formed email address."""
    return df.filter(is_valid_email(column))


def normalize_code(column: str) -> Column:
    """Trim and lowercase a code column."""
    return F.lower(trim(column))


def normalize_codes(
    df: DataFrame, upper: Sequence[str] = (), lower: Sequence[str] = ()
) -> DataFrame:
    """Trim code columns, uppercasing those in `upper` and lowercasing those in `lower`."""
    return df.withColumns(
        {name: F.upper(trim(name)) for name in upper}
        | {name: normalize_code(name) for name in lower}
    )


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows with a null in any of `columns`. Empty strings are allowed."""
    return df.dropna(subset=list(columns))


def clamp_range(
    df: DataFrame, column: str, low: float = 0.0, high: float = 100.0
) -> DataFrame:
    """Cast the column to double and clamp it between `low` and `high`, preserving nulls."""
    value = col(column).cast("double")
    return df.withColumn(
        column, when(value.isNotNull(), greatest(lit(low), least(value, lit(high))))
    )


def filter_enum(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Keep the rows whose column holds one of the `allowed` values."""
    return df.filter(col(column).isin(*allowed))


def filter_positive_amount(df: DataFrame) -> DataFrame:
    """Keep the rows with a positive amount."""
    return df.filter(col("amount") > 0)


def decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast every top-level decimal column to double, quoting names to handle special characters."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {
            name: col("`" + name.replace("`", "``") + "`").cast("double")
            for name in decimal_cols
        }
    )
