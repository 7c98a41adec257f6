"""Predict a request's district from its coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.geo import grid_cell
from civiclake.gold.tables import count_requests
from civiclake.operators.lookups import Lookup
from civiclake.operators.nearest import with_nearest_site
from civiclake.operators.ranking import commonest
from civiclake.schemas import COORDINATE_FIELDS, DISTRICT
from civiclake.sources.scratch import materialize

# Cells of about 100 metres, falling back to about 400 where the finer cell has no training rows.
VOTING_GRIDS = (1024, 256)


def predict_district(training: DataFrame, requests: DataFrame) -> DataFrame:
    """Add `predicted_district` to geocoded requests, training on geocoded rows with a district.

    Uses the most frequent training district in the request's grid cell, which handles boundaries
    of any shape and tolerates occasional wrong labels. If neither grid has a match, falls back to
    the district with the nearest median position. Returns no rows if there is no training data.
    """
    medians = [F.percentile_approx(axis, 0.5).alias(axis) for axis in COORDINATE_FIELDS]
    centres = training.groupBy(F.col(DISTRICT).alias("site_id")).agg(*medians)
    predictions = with_nearest_site(requests, centres).withColumnRenamed(
        "site_id", "predicted_district"
    )

    cell_keys = ["cell_y", "cell_x"]
    for cells_per_degree in sorted(VOTING_GRIDS):
        district_counts = count_requests(
            training, *grid_cell(cells_per_degree), DISTRICT
        )
        cell_modes = materialize(
            district_counts.groupBy(*cell_keys).agg(commonest(DISTRICT).alias("winner"))
        )
        with_cells = predictions.select("*", *grid_cell(cells_per_degree))
        joined = Lookup(cell_modes, cell_keys, is_stored=True).join(with_cells, "left")
        district = F.coalesce("winner", "predicted_district").alias(
            "predicted_district"
        )
        predictions = joined.select(*requests.columns, district)
    return predictions
