"""Database loading as a named query."""

from pyspark.sql import DataFrame, SparkSession
from ledgersift.sources.extracts import read_core_extracts
