"""Coordinate validation and spatial grid helpers, in decimal degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_coordinates() -> Column:
    """Check that a Silver row has non-null coordinates, without validating their range."""
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def on_globe() -> Column:
    """Check that a Silver row's latitude and longitude are within their valid ranges."""
    return (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)


def grid_cell(cells_per_degree: Column | float) -> list[Column]:
    """Return the grid indices `cell_y` and `cell_x`.

    Use a power of two for `cells_per_degree` to keep the cell boundaries exact.
    """
    return [
        F.floor(F.col("latitude") * cells_per_degree).alias("cell_y"),
        F.floor(F.col("longitude") * cells_per_degree).alias("cell_x"),
    ]
