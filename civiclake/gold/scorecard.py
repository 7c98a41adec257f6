"""District scorecard: an ad hoc, parameterized SQL query over the Gold serving tables."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.gold.serving import query_gold

_STRUGGLING_DISTRICTS_SQL = """
SELECT
    council_district,
    speed.primary_community_board,
    speed.total_volume,
    median_resolution_hours,
    open_to_closed_ratio,
    top_complaint_type,
    coalesce(channel.volume, 0) / speed.total_volume AS channel_share
FROM g1_district_performance AS speed
JOIN g5_bottleneck_analysis USING (council_district)
LEFT JOIN g11_geo_density USING (council_district)
LEFT JOIN (
    SELECT * FROM g8_channel_mix_by_district WHERE open_data_channel_type = :channel
) AS channel USING (council_district)
WHERE exceeds_citywide OR median_resolution_hours > :slow_hours
"""


def struggling_districts(
    spark: SparkSession, gold_dir: str, slow_hours: float, channel: str
) -> DataFrame:
    """Return districts with a high backlog or slow resolution.

    A district qualifies if its open-to-closed ratio exceeds the citywide ratio or its median
    resolution time exceeds `slow_hours`. Each row includes the district's top complaint type and
    the share of its requests submitted through `channel`.
    """
    parameters = {"slow_hours": slow_hours, "channel": channel}
    return query_gold(spark, gold_dir, _STRUGGLING_DISTRICTS_SQL, parameters)
