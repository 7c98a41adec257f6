"""Cluster reports of the same complaint type into incidents by spatiotemporal proximity.

Two reports of one complaint type are linked if their latitude, longitude and time are each within
tolerance. An incident is a connected component of the resulting graph.

A single address can have millions of reports, so reports are never self-joined. Instead, space and
time are bucketed into grid cells exactly one tolerance wide. All reports in a cell are then linked,
and edges can only exist between adjacent cells. With offsets measured from each cell's own origin
and signed in the direction from the near cell to the far cell, two reports are within tolerance if
and only if the far offset is <= the near offset on every axis. The cells' extreme points resolve
this dominance test for almost all cell pairs, and a sweep-line pass resolves the rest.
"""

from datetime import timedelta
from functools import reduce
from itertools import product
from operator import and_, le

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.geo import grid_cell, on_globe
from civiclake.functions.times import seconds_into_slot, time_slot
from civiclake.operators.components import connected_components
from civiclake.operators.grids import adjacent_cell_pairs
from civiclake.operators.lookups import Lookup
from civiclake.operators.reshaping import explode_variants
from civiclake.operators.sequences import SkewAwareWindow
from civiclake.sources.scratch import materialize

_AXES = ("y", "x", "t")
_SIDES = ("near", "far")
_CELL_KEY = ("complaint_type", "cell_y", "cell_x", "cell_t")
_EDGE_COLUMNS = ("scope", "source", "target")


def incident_clusters(
    silver_df: DataFrame,
    cells_per_degree: int = 2048,
    time_tolerance: timedelta = timedelta(hours=3),
) -> DataFrame:
    """Return one row per incident with at least two distinct request keys.

    The default spatial tolerance is about 50 metres. `cells_per_degree` must be a power of two.
    """
    reports_df = materialize(
        _assign_grid_cells(silver_df, cells_per_degree, time_tolerance)
    )
    cells_df = materialize(_occupied_cells(reports_df))
    components_df = connected_components(_cell_edges(cells_df, reports_df))
    cell_components_df = materialize(
        cells_df.join(components_df, "node").select(*_CELL_KEY, "component")
    )

    isolated_cell = F.when(F.col("component").isNull(), F.struct(*_CELL_KEY[1:])).alias(
        "lone_cell"
    )
    requests_df = (
        Lookup(cell_components_df, _CELL_KEY, is_stored=True)
        .join(reports_df, "left")
        .groupBy("complaint_type", "component", isolated_cell, "unique_key")
        .agg(
            F.min("created_date").alias("first_created"),
            F.max("created_date").alias("last_created"),
            F.count("*").alias("reports"),
            F.count_if(~F.col("is_closed")).alias("open_reports"),
        )
    )
    return (
        requests_df.groupBy("complaint_type", "component", "lone_cell")
        .agg(
            F.min("unique_key").alias("first_key"),
            F.min("first_created").alias("first_created"),
            F.max("last_created").alias("last_created"),
            F.count("*").alias("request_count"),
            F.sum("reports").alias("report_count"),
            F.sum("open_reports").alias("open_count"),
        )
        .filter(F.col("request_count") > 1)
        .drop("component", "lone_cell")
    )


def _assign_grid_cells(
    silver_df: DataFrame, cells_per_degree: int, time_tolerance: timedelta
) -> DataFrame:
    """Assign each report a grid cell and its offset from the cell origin on each axis."""
    created_at = F.col("created_date")
    y = F.col("latitude") * cells_per_degree
    x = F.col("longitude") * cells_per_degree
    offsets = (
        y - F.floor(y),
        x - F.floor(x),
        seconds_into_slot(created_at, time_tolerance),
    )
    return silver_df.filter(on_globe()).select(
        "complaint_type",
        "unique_key",
        "created_date",
        "is_closed",
        *grid_cell(cells_per_degree),
        time_slot(created_at, time_tolerance).alias("cell_t"),
        *[offset.alias(axis) for axis, offset in zip(_AXES, offsets)],
    )


def _occupied_cells(reports_df: DataFrame) -> DataFrame:
    """Return each cell with a `node` id and the offsets of its min and max report on each axis."""
    offset = F.struct(*_AXES)

    def get_extreme_offsets(axis: str) -> Column:
        extremes = F.min_by(offset, axis), F.max_by(offset, axis)
        return F.array(*[point[name] for point in extremes for name in _AXES]).alias(
            f"outermost_{axis}"
        )

    cells_df = reports_df.groupBy(*_CELL_KEY).agg(*map(get_extreme_offsets, _AXES))
    return cells_df.withColumn("node", F.monotonically_increasing_id())


def _cell_edges(cells_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Return edges between adjacent cells that contain at least one linked pair of reports."""
    steps = {
        f"step_{a}": F.col(f"far.cell_{a}") - F.col(f"near.cell_{a}") for a in _AXES
    }
    pairs_df = adjacent_cell_pairs(
        cells_df, "complaint_type", _CELL_KEY[1:]
    ).withColumns(steps)
    pairs_df = pairs_df.withColumns(
        _closest_report_offsets("near") | _closest_report_offsets("far")
    )
    near_points, far_points = (
        [_point_columns(f"{side}_{axis}_") for axis in _AXES] for side in _SIDES
    )
    is_linked = F.greatest(
        *[_is_within_reach(near, far) for near, far in product(near_points, far_points)]
    )

    # Per-axis upper bounds on the near cell's signed offsets and lower bounds on the far cell's.
    near_max, far_min = (
        [F.col(f"{side}_{a}_{a}").alias(a) for a in _AXES] for side in _SIDES
    )
    sweep_input = F.struct(
        *[
            F.struct(*[f"{side}.{name}" for name in _CELL_KEY]).alias(side)
            for side in _SIDES
        ],
        *steps,
        F.struct(*near_max).alias("front"),
        F.struct(*far_min).alias("rear"),
    )
    candidate_edge = F.struct(
        "scope",
        F.col("near.node").alias("source"),
        F.col("far.node").alias("target"),
        F.when(~is_linked, sweep_input).alias("question"),
    )
    # A filter would be pushed into the join, making its generated code too large to compile.
    candidates_df = materialize(
        pairs_df.select(
            F.inline(
                F.when(_is_within_reach(near_max, far_min), F.array(candidate_edge))
            )
        )
    )
    edges_df = candidates_df.filter(F.col("question").isNull()).select(*_EDGE_COLUMNS)
    unresolved_df = candidates_df.filter(F.col("question").isNotNull()).select(
        *_EDGE_COLUMNS, "question.*"
    )
    return (
        edges_df
        if unresolved_df.isEmpty()
        else edges_df.unionByName(_sweep(unresolved_df, reports_df))
    )


def _closest_report_offsets(side: str) -> dict[str, Column]:
    """Return the signed offsets of the report closest to the other cell along each axis."""
    columns = {}
    for axis in _AXES:
        other_is_higher = (F.col(f"step_{axis}") > 0) == (side == "near")
        start = other_is_higher.cast("int") * len(_AXES)
        for index, name in enumerate(_AXES):
            offset = F.get(f"{side}.outermost_{axis}", start + index)
            columns[f"{side}_{axis}_{name}"] = offset * F.col(f"step_{name}")
    return columns


def _sweep(pairs_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Find linked cell pairs by sweeping their reports, using O(n log n) rows instead of O(n^2).

    Each pair's reports are indexed along the time axis, far reports first on ties. If a far report
    precedes a near one, the highest differing bit of their indexes is 0 for far and 1 for near.
    Grouping by that bit position and the higher bits therefore enforces the time constraint. Within
    each group, a sweep along the y axis tracks the running minimum x offset of the far reports.
    """
    sides = explode_variants(
        {"is_near": side == "near", **{name: F.col(side)[name] for name in _CELL_KEY}}
        for side in _SIDES
    )
    pair_reports_df = Lookup(
        pairs_df.select("*", sides).drop(*_SIDES), _CELL_KEY, is_stored=True
    ).join(reports_df)
    is_candidate = F.when(
        F.col("is_near"), _is_within_reach(_point_columns(), _point_columns("rear."))
    ).otherwise(_is_within_reach(_point_columns("front."), _point_columns()))
    points_df = materialize(
        pair_reports_df.withColumns(
            {axis: F.col(axis) * F.col(f"step_{axis}") for axis in _AXES}
        )
        .filter(is_candidate)
        .select(*_EDGE_COLUMNS, "is_near", *_AXES)
        .distinct()
    )

    indexed_df = SkewAwareWindow(
        points_df, _EDGE_COLUMNS, ["t", "is_near", "y", "x"]
    ).annotate(points_df)
    bit_positions = F.sequence(F.lit(0), F.length(F.bin(F.col("length") - 1)) - 1)
    high_bits = F.call_function("shiftright", F.col("position") - 1, F.col("bit"))
    bit_groups_df = (
        indexed_df.withColumn("bit", F.explode(bit_positions))
        .filter((high_bits % 2 == 1) == F.col("is_near"))
        .select(*points_df.columns, "bit", F.shiftright(high_bits, 1).alias("above"))
    )
    y_window = SkewAwareWindow(
        bit_groups_df, [*_EDGE_COLUMNS, "bit", "above"], ["y", "is_near", "x", "t"]
    )
    running_max_df = y_window.annotate(
        bit_groups_df, F.when(~F.col("is_near"), -F.col("x"))
    )
    is_linked = F.col("is_near") & (-F.col("running_max") <= F.col("x"))
    return running_max_df.filter(is_linked).select(*_EDGE_COLUMNS).distinct()


def _point_columns(prefix: str = "") -> list[Column]:
    return [F.col(f"{prefix}{axis}") for axis in _AXES]


def _is_within_reach(near: list[Column], far: list[Column]) -> Column:
    """Return whether the far point's signed offset is <= the near point's on every axis."""
    return reduce(and_, map(le, far, near))
