"""State boundary shapes for the sales map.

Shapes come either as a table (`feature_id`, `name`, `geometry_type`,
`geometry` as GeoJSON text) or as a GeoJSON FeatureCollection file, which is
read with Spark's JSON reader and flattened to the same table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.schema import BOUNDARY_SCHEMA
from salesmart.sources.star import current_snapshot, read_table

def read_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """The `state_boundaries` table stored beside the star, or in a warehouse's current load."""
    try:
        return read_table(spark, root, "state_boundaries", BOUNDARY_SCHEMA)
    except AnalysisException:
        folder = current_snapshot(spark, root)
        if folder is None:
            raise
        return read_table(spark, folder, "state_boundaries", BOUNDARY_SCHEMA)


def read_geojson_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """A GeoJSON FeatureCollection file as one row per feature.

    The geometry is kept as GeoJSON text, so Polygon and MultiPolygon
    features read alike.
    """
    raw = spark.read.option("multiLine", "true").schema("features array<string>").json(path)
    features = raw.select(F.explode("features").alias("feature"))
    return features.select(
        F.get_json_object("feature", "$.id").alias("feature_id"),
        F.get_json_object("feature", "$.properties.name").alias("name"),
        F.get_json_object("feature", "$.geometry.type").alias("geometry_type"),
        F.get_json_object("feature", "$.geometry").alias("geometry"),
    )
