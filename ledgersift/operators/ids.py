"""Binary ID encoding to reduce shuffle size. Random UUID strings dominate shuffled rows and compress poorly."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgersift.operators.joins import is_small

_ID_COLUMNS = frozenset(
    "txn_id account_id customer_id merchant_id from_account_id to_account_id from_customer_id".split()
)
_ID_COLUMNS |= {"src", "dst"}

# Only UUIDs pack to exactly 16 bytes: any other string of 16 bytes or more gets a padding byte.
_PACK_UUID_SQL = r"""CASE
    WHEN `id` RLIKE r'\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z' THEN unhex(replace(`id`, '-'))
    WHEN octet_length(`id`) < 16 THEN binary(`id`)
    ELSE concat(binary(`id`), X'00')
END"""
_UNPACK_UUID_SQL = """CASE
    WHEN length(`id`) = 16 THEN lower(concat_ws(
        '-', hex(substr(`id`, 1, 4)), hex(substr(`id`, 5, 2)), hex(substr(`id`, 7, 2)), hex(substr(`id`, 9, 2)),
        hex(substr(`id`, 11, 6))
    ))
    WHEN length(`id`) < 16 THEN string(`id`)
    ELSE string(substr(`id`, 1, length(`id`) - 1))
END"""


def with_packed_ids(transform: Callable[..., DataFrame], *dfs: DataFrame) -> DataFrame:
    """Apply `transform(*dfs)` with UUIDs packed so that they are shuffled as 16 bytes instead of 36.

    Other strings round-trip unchanged, and distinct IDs stay distinct. The transform may compare IDs for equality
    but must not rely on their order, and must return them in columns listed in `_ID_COLUMNS`. Packing is skipped
    if all inputs are small or any ID column is not a string.
    """
    if any(
        dtype != "string"
        for df in dfs
        for name, dtype in df.dtypes
        if name in _ID_COLUMNS
    ) or all(map(is_small, dfs)):
        return transform(*dfs)
    return _convert_id_columns(
        transform(*(_convert_id_columns(df, _PACK_UUID_SQL) for df in dfs)),
        _UNPACK_UUID_SQL,
    )


def _convert_id_columns(df: DataFrame, sql_template: str) -> DataFrame:
    return df.withColumns(
        {
            name: expr(sql_template.replace("`id`", name))
            for name in df.columns
            if name in _ID_COLUMNS
        }
    )
