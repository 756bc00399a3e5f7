"""Site visit planning: sampling completed contracts and clustering ongoing ones into zones."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.functions.flags import is_inside_country
from worksledger.functions.geometry import grid_cell
from worksledger.functions.numbers import ceil_divide
from worksledger.functions.text import content_hash
from worksledger.operators.ordered import with_group_position
from worksledger.plans.silver.contracts import read_current_contracts
from worksledger.scratch import materialize

Point = tuple[float, float]

# The initial fit uses weighted grid cells at this resolution, so its input is bounded by the country's size.
FITTING_CELLS_PER_DEGREE = 16

# A zone has converged when its centre is within this many degrees of its contracts' mean position.
CONVERGENCE_TOLERANCE_DEGREES = 0.05


def draw_stratified_sample(
    contracts: DataFrame, one_in_n: int = 50, seed: str = "inspection"
) -> DataFrame:
    """Sample one in ``one_in_n`` of each office's completed contracts, rounded up, with sampling weights.

    Contracts are ordered by a hash of ``seed`` and their id, so the sample is reproducible.
    """
    sort_key = content_hash(F.concat(F.lit(f"{seed}|"), "contract_id")).alias("lot")
    ranked = with_group_position(
        contracts.filter("status = 'Completed'").select("contract_id", "deo", sort_key),
        ["deo"],
        ["lot"],
    )
    sample_size = ceil_divide("group_size", one_in_n)
    return ranked.filter(F.col("position") <= sample_size).select(
        "contract_id",
        "deo",
        F.col("position").alias("draw_order"),
        F.col("group_size").alias("stratum_size"),
        (F.col("group_size") / sample_size).alias("weight"),
    )


def cluster_into_zones(
    contracts: DataFrame, num_zones: int = 20, seed: int = 0
) -> DataFrame:
    """Cluster ongoing contracts into ``num_zones`` compact zones, or one per distinct point if there are fewer.

    Initial centres come from k-means on grid cell aggregates. Iterations over the individual contracts then
    move each centre to its zone's mean and seed any missing zone at a point far from its assigned centre.
    """
    ongoing = contracts.filter((F.col("status") == "On-Going") & is_inside_country())
    points = materialize(ongoing.select("contract_id", "latitude", "longitude"))
    centres = (
        [(0.0, 0.0)]
        if points.isEmpty()
        else _refine_centres(points, _fit_centres(points, num_zones, seed), num_zones)
    )
    return _with_nearest_centre(points, centres).drop("gap")


def _fit_centres(points: DataFrame, num_zones: int, seed: int) -> list[Point]:
    cell_keys = [
        grid_cell(axis, FITTING_CELLS_PER_DEGREE) for axis in ("latitude", "longitude")
    ]
    mean = array_to_vector(F.array(F.avg("latitude"), F.avg("longitude"))).alias("mean")
    cells = materialize(
        points.groupBy(*cell_keys)
        .agg(mean, F.count("*").alias("weight"))
        .select("mean", "weight")
    )
    # KMeans needs at least two clusters, and more points than clusters.
    if num_zones == 1 or cells.count() <= num_zones:
        return [
            tuple(cell.mean.toArray().tolist())
            for cell in cells.orderBy("mean").take(num_zones)
        ]
    model = KMeans(
        featuresCol="mean",
        weightCol="weight",
        k=num_zones,
        seed=seed,
        tol=CONVERGENCE_TOLERANCE_DEGREES / 5,
    ).fit(cells)
    return [tuple(centre.tolist()) for centre in model.clusterCenters()]


def _refine_centres(
    points: DataFrame, centres: list[Point], num_zones: int
) -> list[Point]:
    """Iterate until the centres converge and no zone is empty. Each pass collects only one row per zone."""
    point = F.struct("latitude", "longitude")
    aggregations = [
        F.struct(F.avg("latitude"), F.avg("longitude")).alias("mean"),
        F.max(F.struct("gap", "latitude", "longitude")).alias("farthest"),
        (F.min(point) != F.max(point)).alias("divisible"),
    ]
    while True:
        zone_stats = sorted(
            _with_nearest_centre(points, centres)
            .groupBy("zone")
            .agg(*aggregations)
            .collect()
        )
        centres_in_use = [centres[zone.zone] for zone in zone_stats]
        seed_points = sorted(
            (zone.farthest for zone in zone_stats if zone.divisible), reverse=True
        )[: num_zones - len(zone_stats)]
        if seed_points:
            centres = centres_in_use + [
                (row.latitude, row.longitude) for row in seed_points
            ]
        elif all(
            math.dist(centre, zone.mean) <= CONVERGENCE_TOLERANCE_DEGREES
            for centre, zone in zip(centres_in_use, zone_stats)
        ):
            return centres_in_use
        else:
            centres = [tuple(zone.mean) for zone in zone_stats]


def _with_nearest_centre(points: DataFrame, centres: list[Point]) -> DataFrame:
    """Add the nearest centre's index (``zone``), coordinates and squared distance (``gap``) to each point."""
    latitudes, longitudes = (F.lit(list(axis)) for axis in zip(*centres))
    squared_distances = F.zip_with(
        latitudes,
        longitudes,
        lambda y, x: (y - F.col("latitude")) ** 2 + (x - F.col("longitude")) ** 2,
    )
    zone = (F.array_position("gaps", F.array_min("gaps")) - 1).cast("int")
    return points.withColumn("gaps", squared_distances).select(
        *points.columns,
        zone.alias("zone"),
        latitudes[zone].alias("centre_latitude"),
        longitudes[zone].alias("centre_longitude"),
        F.array_min("gaps").alias("gap"),
    )


@job
def inspection_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 2% sample of each district office's completed contracts for site inspection."""
    return draw_stratified_sample(read_current_contracts(spark, data_dir))


@job
def inspection_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ongoing contracts into twenty compact zones, one per field team."""
    return cluster_into_zones(read_current_contracts(spark, data_dir))
