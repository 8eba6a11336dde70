"""SQL over registered tables: SELECTs that return rows and statements that do not."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# The ranking's rollup-and-join SELECT; NaN ratings count as NULL.
RANKING_SELECT = """
SELECT p.google_id, p.name, p.type, p.category, p.us_state, p.city, r.rating, r.number_of_reviews
FROM company_profiles p
JOIN (SELECT google_id,
             AVG(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS rating,
             MAX(reviews) AS number_of_reviews
      FROM customer_reviews GROUP BY google_id) r
  ON p.google_id = r.google_id
"""

SNAPSHOT_SUMMARY_SELECT = """
SELECT usdot_num, count(*) AS snapshots, max(snapshot_date) AS last_snapshot
FROM carrier_snapshots GROUP BY usdot_num
"""


def register(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_query(spark: SparkSession, tables: Mapping[str, DataFrame], query: str, args: dict | None = None) -> DataFrame:
    """Run a SELECT over the given tables, registered under their names."""
    register(tables)
    return spark.sql(query, args) if args else spark.sql(query)


def create_table_as(spark: SparkSession, tables: Mapping[str, DataFrame], table: str, select: str) -> DataFrame:
    """Replace catalog table ``table`` with the result of ``select`` and read it back.

    The statements return no rows; the table is committed in the catalog when
    they return and is visible to later readers.
    """
    register(tables)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} USING parquet AS {select}")
    return spark.table(table)
