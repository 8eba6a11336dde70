"""The project's tables and where they live.

A *table folder* holds one Parquet dataset per table, named ``<table>.parquet``.
Readers declare nothing beyond the path: Parquet carries the schema, and
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PROFILES = "company_profiles"
REVIEWS = "customer_reviews"
TRANSLATIONS = "review_translations"
REGISTRY = "carrier_registry"
SNAPSHOTS = "carrier_snapshots"
SAFETY = "carrier_safety"
COMPLAINTS = "carrier_complaints"
LEXICON = "sentiment_lexicon"
INTENSIFIERS = "intensifier_words"
STOP_WORDS = "stop_words"

# The six source tables loaded by the daily ingest.
SOURCE_TABLES = (PROFILES, REVIEWS, REGISTRY, SNAPSHOTS, SAFETY, COMPLAINTS)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the table folder ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_if_present(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None if there is none; any other failure to read is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
