"""SparkSession setup. These settings affect performance only, not results."""

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    # Loops and micro-batches reuse plans, and one job exceeds the default of 100 cache entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
SESSION_DEFAULTS = {
    # Hash-aggregate sketches for up to 1024 groups before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
}


def get_session(
    app_name: str = "tillbook", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session, with ``settings`` overriding the submitted configuration."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
