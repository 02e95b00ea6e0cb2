"""SparkSession setup for the data lake jobs."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

FIXED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing call sites costs several extra JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied unless set by the cluster. Shuffle partition size determines output file size,
# and Spark's 64 MB default would produce millions of files for a large table.
DEFAULT_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m"}

# Settings required by Delta Lake in addition to its JARs.
DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}

# Maps the environment variables for an S3-compatible object store to their S3A options.
STORE_ENV_VARS = {
    "AWS_ACCESS_KEY": "access.key",
    "AWS_SECRET_KEY": "secret.key",
    "AWS_ENDPOINT": "endpoint",
    "AWS_REGION": "endpoint.region",
}


def get_store_settings(environment: Mapping[str, str] = os.environ) -> dict[str, str]:
    """Build the Spark settings for the object store from environment variables.

    Without keys, Hadoop's default credential provider chain applies. A custom endpoint uses path-style access,
    as self-hosted stores expect, and TLS unless it starts with ``http://``.
    """
    options = {
        option: environment[name]
        for name, option in STORE_ENV_VARS.items()
        if environment.get(name)
    }
    if ("access.key" in options) != ("secret.key" in options):
        raise ValueError("AWS_ACCESS_KEY and AWS_SECRET_KEY must be set together")
    if "endpoint" in options:
        options["path.style.access"] = "true"
        options["connection.ssl.enabled"] = (
            "false" if options["endpoint"].startswith("http://") else "true"
        )
    return {f"spark.hadoop.fs.s3a.{option}": value for option, value in options.items()}


def build_session(
    app_name: str = "gridtarn",
    *,
    delta: bool = False,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with object store access. The master and metastore come from Spark's own config."""
    config = {
        **FIXED_SETTINGS,
        **(DELTA_SETTINGS if delta else {}),
        **get_store_settings(),
        **(settings or {}),
    }
    spark = SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
    for key in DEFAULT_SETTINGS.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, DEFAULT_SETTINGS[key])
    # Spark passes spark.hadoop.* settings to Hadoop only at startup. Unprefixed keys also apply to a running session.
    for key, value in config.items():
        if key.startswith("spark.hadoop."):
            spark.conf.set(key.removeprefix("spark.hadoop."), value)
    return spark


def fork_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the current config plus ``overrides``, isolating one job's tuning from other jobs."""
    new_session = spark.newSession()
    inherited_config = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_config.get(key) != value and (
            new_session.conf.isModifiable(key) or not _is_spark_setting(key)
        ):
            new_session.conf.set(key, value)
    return new_session


def _is_spark_setting(key: str) -> bool:
    return key.startswith("spark.") and not key.startswith("spark.gridtarn.")
