"""Build a Spark session with the recommended settings. All jobs also accept any other session."""

import os

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One series can hold a third of all records, so split skewed partitions even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Bronze documents are a few kilobytes each; at the default of 4 MB a task would read only 32 of them.
    "spark.sql.files.openCostInBytes": "256k",
    # These two settings allow generated code to be reused across a load's many short jobs and across micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("serieslake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> str | None:
    """Return a library setting. For example, "jdbc.url" reads `spark.serieslake.jdbc.url`, then `SERIESLAKE_JDBC_URL`."""
    env_var = f"SERIESLAKE_{name.upper().replace('.', '_')}"
    return spark.conf.get(f"spark.serieslake.{name}", None) or os.environ.get(env_var)
