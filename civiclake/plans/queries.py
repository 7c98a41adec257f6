"""Named queries that run multiple layers against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.plans.refresh import FullRefresh
from civiclake.snapshot import AS_OF, INGEST_CUTOFF, request_feed
from civiclake.sources.scratch import scratch_path


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh that stops and resumes after Silver; return the served district table."""
    feed = request_feed(spark, data_dir)
    output_dir = scratch_path(spark, "lake")
    refresh = FullRefresh(
        spark, feed, output_dir, INGEST_CUTOFF, AS_OF, allow_empty=True
    )
    refresh.run(through="silver")
    refresh.run()
    return spark.table("g1_district_performance")
