"""SparkSession factory with default configuration tuned for this project's jobs.

The library also works with an externally created session: these settings do not affect results.
"""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A report runs hundreds of stages; the default cache of 100 compiled classes would thrash.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "habitlens",
    master: str | None = None,
    extra_conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return the active session unchanged, or create one.

    ``master`` defaults to the value set by ``spark-submit``.
    """
    if active_session := SparkSession.getActiveSession():
        return active_session
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**DEFAULT_SPARK_CONF, **(extra_conf or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()
