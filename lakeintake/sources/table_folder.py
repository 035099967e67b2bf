"""Runs stored queries against a folder of Parquet tables, for sources that are exports rather than databases."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakeintake.sources import folders
from lakeintake.sources.database import DEFAULT_SPLITS, without_split_marker
from lakeintake.sources.sql_catalog import identifier


@dataclass(frozen=True)
class TableFolder:
    """A query source backed by the ``<name>.parquet`` tables in ``path``."""

    path: str

    def query(
        self, spark: SparkSession, sql: str, splits: int = DEFAULT_SPLITS
    ) -> DataFrame:
        """Run a Spark SQL query against these tables. ``splits`` is ignored because files are split by size."""
        files = [
            name
            for name in folders.children(spark, self.path)
            if name.endswith(".parquet")
        ]
        # CTEs scope the table names to this query and take precedence over session views with the same name.
        ctes = [
            f"{identifier(name)} AS (SELECT * FROM {identifier('parquet', f'{self.path}/{file}')})"
            for file in files
            if (name := file.removesuffix(".parquet")).lower() in sql.lower()
        ]
        with_clause = f"WITH {', '.join(ctes)} " if ctes else ""
        return spark.sql(f"{with_clause}SELECT * FROM ({without_split_marker(sql)}\n)")
