"""Daily smoke coverage and plume tracking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions import geometry, times
from hazeline.operators.components import with_component
from hazeline.operators.dissolve import covered_area
from hazeline.operators.joins import lookup
from hazeline.operators.ordered import max_aggregate, with_preceding
from hazeline.operators.spatial import join_intersecting_boxes
from hazeline.runtime import materialize
from hazeline.sources.schemas import FILE_COLUMNS, SNAPSHOT_ORDER

TRACK_GAP_HOURS = 18


def daily_coverage(plumes: DataFrame) -> DataFrame:
    """Compute smoke coverage in square degrees per sector, day and density class, counting overlaps once."""
    keys = ["sector_id", "smoke_date", "density_class"]
    geometries = materialize(
        plumes.withColumn("smoke_date", times.day("end_utc")).select(*keys, "geom")
    )
    counts = geometries.groupBy(*keys).agg(F.count("*").alias("plumes"))
    return counts.join(covered_area(geometries, keys), keys, "left").fillna(0.0, "area")


def assign_tracks(plumes: DataFrame, max_gap_hours: int = TRACK_GAP_HOURS) -> DataFrame:
    """Assign each plume to a track: a connected component of intersecting same-class plumes in consecutive files."""
    nodes = materialize(
        plumes.select(
            *FILE_COLUMNS,
            "pos",
            "density_class",
            "geom",
            F.monotonically_increasing_id().alias("node")
        )
    )
    consecutive_files = with_preceding(
        nodes.select(*FILE_COLUMNS).distinct(),
        ["sector_id"],
        SNAPSHOT_ORDER,
        before=max_aggregate(F.struct(*SNAPSHOT_ORDER)),
    ).filter(
        F.col("fetched_at") <= times.plus_hours("before.fetched_at", max_gap_hours)
    )
    predecessors = consecutive_files.select(
        "file_id", F.col("before.file_id").alias("follows")
    )
    outline = F.explode(F.transform("geom", geometry.outline)).alias("outline")
    outlines = materialize(
        nodes.select("file_id", "density_class", "node", outline).join(
            predecessors, "file_id", "left"
        )
    )
    earlier = outlines.select(
        "file_id",
        "density_class",
        F.col("node").alias("a"),
        F.col("outline").alias("earlier"),
    )
    later = outlines.select(
        F.col("follows").alias("file_id"),
        "density_class",
        F.col("node").alias("b"),
        F.col("outline").alias("later"),
    )
    edges = join_intersecting_boxes(
        earlier, later, "earlier.box", "later.box", ["file_id", "density_class"]
    ).filter(geometry.polygons_intersect(F.col("earlier"), F.col("later")))
    members = with_component(nodes.drop("geom"), edges)
    first_plume = F.min(F.struct(*SNAPSHOT_ORDER, "pos"))
    tracks = members.groupBy("component").agg(
        first_plume["file_id"].alias("track_file_id"),
        first_plume["pos"].alias("track_pos"),
        F.count("*").alias("track_plumes"),
        F.min("fetched_at").alias("track_start"),
        F.max("fetched_at").alias("track_end"),
    )
    return lookup(
        members.select("component", "file_id", "pos"), tracks, ["component"]
    ).drop("component")
