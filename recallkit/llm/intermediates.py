"""Limit a multi-step operator's peak disk usage to that of its largest step."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from recallkit.storage.scratch import new_scratch_location, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def keeps_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Make the operator run eagerly and persist its result on shared storage until the application ends.

    While it runs, Spark deletes each step's shuffle files as soon as the step is materialized, rather than waiting
    for garbage collection. The operator's intermediate tables are removed when it finishes.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        location = new_scratch_location(spark)
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            with scratch_scope(spark):
                result = operator(df, *args, **kwargs)
                result.write.parquet(location)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        return spark.read.schema(result.schema).parquet(location)

    return wrapper
