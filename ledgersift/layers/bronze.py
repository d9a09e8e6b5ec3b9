"""Bronze layer: unmodified source rows with lineage metadata."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

LINEAGE_COLUMNS = ("_ingested_at", "_source_table", "_batch_id")
# Rows ingested after the full extract carry the ID of their source change event or message.
VERSION_COLUMNS = ("_change_id", "_message_id")


def add_lineage(
    df: DataFrame,
    source_table: str,
    batch_id: str | Column,
    ingested_at: datetime | Column,
) -> DataFrame:
    """Add the ingestion timestamp, source table and batch ID to every row."""
    lineage_values = map(lit, (ingested_at, source_table, batch_id))
    return df.withColumns(dict(zip(LINEAGE_COLUMNS, lineage_values, strict=True)))


def drop_lineage(df: DataFrame) -> DataFrame:
    """Drop the lineage and version columns, if present."""
    return df.drop(*LINEAGE_COLUMNS, *VERSION_COLUMNS)
