"""Compact spatial partitioning with k-means."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, desc

from zonetag.functions.planar import POINT, XY, double
from zonetag.kernels.centres import nearest_centres
from zonetag.operators.columns import to_named_columns
from zonetag.operators.grid import Grid

Centre = tuple[float, float]

_SAMPLES_PER_CENTRE = 200
_SAMPLE_ITERATIONS = 12
_CONVERGENCE_TOLERANCE = 0.005


def fit_centres(points: DataFrame, grid: Grid, k: int, seed: int = 0) -> list[Centre]:
    """Fit at most ``k`` centres with a low sum of squared distances. Materialize ``points`` first.

    Most k-means iterations run on a weighted sample of the positions, which outliers cannot collapse. A few
    iterations over all points then refine the result. If the cells of ``grid`` have a lower cost, their means
    are refined instead. Fewer than ``k`` centres are returned only if there are fewer distinct positions.
    """
    sample = _sample_weighted_positions(points, _SAMPLES_PER_CENTRE * k, seed)
    initial_centres = [position for position, _ in sample[:k]]
    if 1 < k < len(sample):
        sample_table = pa.table(
            {
                "features": [position for position, _ in sample],
                "weight": [weight for _, weight in sample],
            }
        )
        vectors = points.sparkSession.createDataFrame(sample_table).coalesce(1)
        vectors = vectors.withColumn("features", array_to_vector("features"))
        initial_centres = (
            KMeans(k=k, seed=seed, weightCol="weight", maxIter=_SAMPLE_ITERATIONS)
            .fit(vectors)
            .clusterCenters()
        )
    centres, cost = _refine_centres(
        points, [tuple(centre) for centre in initial_centres], k
    )
    if grid.n**2 <= k:
        cells = _collect_cluster_stats(
            points.selectExpr("*", "0D AS cost"), grid.home_cell()
        )
        if sum(cell.scatter for cell in cells) < cost:
            centres, _ = _refine_centres(
                points, [(cell.x, cell.y) for cell in cells], k
            )
    return centres


def create_centres_df(spark: SparkSession, centres: Sequence[Centre]) -> DataFrame:
    """Create a DataFrame of the centres with ``partition_no``, ``centre_x`` and ``centre_y``."""
    rows = ", ".join(
        f"({partition_no}, {double(x)}, {double(y)})"
        for partition_no, (x, y) in enumerate(centres)
    )
    schema = "array<struct<partition_no: int, centre_x: double, centre_y: double>>"
    return spark.sql(f"SELECT inline(cast(array({rows}) AS {schema}))")


def assign_to_centres(points: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Add the nearest centre's ``partition_no``, ``centre_x``, ``centre_y`` and squared distance (``cost``)."""
    nearest_centre_udf = arrow_udf(lambda x, y: nearest_centres(x, y, centres), "int")
    xs, ys = (
        f"cast(array({', '.join(double(centre[axis]) for centre in centres)}) AS array<double>)"
        for axis in (0, 1)
    )
    return (
        points.withColumn("partition_no", nearest_centre_udf("x", "y"))
        .selectExpr(
            "*", f"{xs}[partition_no] AS centre_x", f"{ys}[partition_no] AS centre_y"
        )
        .selectExpr(
            "*", f"{POINT.squared_distance(XY('centre_x', 'centre_y'))} AS cost"
        )
    )


def _sample_weighted_positions(
    points: DataFrame, sample_size: int, seed: int
) -> list[tuple[Centre, float]]:
    """Priority-sample at most ``sample_size`` positions, each weighted by the number of points it represents."""
    uniform_hash = f"(pmod(xxhash64(x, y, {seed}), {2**52}L) + 1) / {2**52}L"
    positions = points.groupBy("x", "y").agg(
        *to_named_columns(points="count(*)", priority=f"count(*) / ({uniform_hash})")
    )
    sample = positions.orderBy(desc("priority"), "x", "y").take(sample_size + 1)
    threshold = sample.pop().priority if len(sample) > sample_size else 0.0
    return [((row.x, row.y), float(max(row.points, threshold))) for row in sample]


def _refine_centres(
    points: DataFrame, centres: list[Centre], k: int
) -> tuple[list[Centre], float]:
    """Run Lloyd's algorithm until the improvement is negligible, returning the centres and their cost.

    Missing or empty clusters are reinitialized at the farthest points of the highest-cost clusters.
    """
    previous_cost = float("inf")
    while True:
        clusters = _collect_cluster_stats(
            assign_to_centres(points, centres), "partition_no"
        )
        cost = sum(cluster.cost for cluster in clusters)
        cost_at_means = sum(cluster.scatter for cluster in clusters)
        splittable = sorted(
            (cluster for cluster in clusters if cluster.scatter > 0),
            key=lambda cluster: -cluster.cost,
        )
        reseeded_centres = [
            (cluster.far_x, cluster.far_y)
            for cluster in splittable[: k - len(clusters)]
        ]
        if (
            cost_at_means >= (1 - _CONVERGENCE_TOLERANCE) * cost
            and not reseeded_centres
        ) or not cost < previous_cost:
            return centres, cost
        centres = [(cluster.x, cluster.y) for cluster in clusters] + reseeded_centres
        previous_cost = cost


def _collect_cluster_stats(points: DataFrame, cluster_expr: str) -> list[Row]:
    """Collect each cluster's mean, ``cost``, sum of squares about the mean (``scatter``) and highest-cost point."""
    return sorted(
        points.groupBy(*to_named_columns(member_of=cluster_expr))
        .agg(
            *to_named_columns(
                x="least(greatest(avg(x), min(x)), max(x))",
                y="least(greatest(avg(y), min(y)), max(y))",
                cost="sum(cost)",
                scatter="(var_pop(x) + var_pop(y)) * count(*)",
                far_x="max_by(x, cost)",
                far_y="max_by(y, cost)",
            )
        )
        .collect()
    )
