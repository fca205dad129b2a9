"""Cluster address coordinates into compact delivery zones with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from martwright.functions.expressions import aliased_columns
from martwright.storage.scratch import write_scratch

ZONE_SCHEMA = "zone_no int, centre_lat double, centre_lng double, point_count bigint, squared_distance double"

Centre = tuple[float, float]


def cluster_into_zones(
    points: DataFrame, num_zones: int = 20, max_iterations: int = 15
) -> DataFrame:
    """Cluster the distinct (``lat``, ``lng``) points and return one row per zone, numbered from south to north.

    Each point is assigned to the nearest centre by Euclidean distance in degrees. Ties go to the lower zone number.
    """
    spark = points.sparkSession
    points_table = write_scratch(points.select("lat", "lng").distinct(), "zone-points")
    if not points_table.row_count:
        return spark.createDataFrame([], ZONE_SCHEMA)
    points = points_table.read(spark)
    centres = sorted(
        _fit_centres(points, min(num_zones, points_table.row_count), max_iterations)
    )

    assignments = points.selectExpr(
        f"{_squared_distances_expr(centres)} AS to_centres"
    ).selectExpr(
        "array_min(to_centres) AS nearest",
        "int(array_position(to_centres, nearest)) AS zone_no",
    )
    zone_stats = assignments.groupBy("zone_no").agg(
        *aliased_columns(point_count="count(*)", squared_distance="sum(nearest)")
    )
    values_sql = ", ".join(
        f"({zone_no}, {lat!r}d, {lng!r}d)"
        for zone_no, (lat, lng) in enumerate(centres, 1)
    )
    zone_centres = spark.sql(
        f"VALUES {values_sql} AS zones (zone_no, centre_lat, centre_lng)"
    )
    return zone_centres.join(zone_stats, "zone_no", "left").fillna(0)


def _fit_centres(
    points: DataFrame, num_centres: int, max_iterations: int
) -> set[Centre]:
    if num_centres == 1:
        return {tuple(points.selectExpr("avg(lat)", "avg(lng)").first())}
    vectors = VectorAssembler(inputCols=["lat", "lng"], outputCol="features").transform(
        points
    )
    model = KMeans(k=num_centres, maxIter=max_iterations, seed=0).fit(vectors)
    centres = {(float(lat), float(lng)) for lat, lng in model.clusterCenters()}
    # Random initialization can yield too few centres on small inputs; add the points farthest from their nearest centre.
    for _ in range(num_centres - len(centres)):
        farthest_point = f"max_by(struct(lat, lng), array_min({_squared_distances_expr(sorted(centres))}))"
        centres.add(tuple(points.selectExpr(farthest_point).first()[0]))
    return centres


def _squared_distances_expr(centres: list[Centre]) -> str:
    return f"array({', '.join(f'pow(lat - ({lat!r}d), 2) + pow(lng - ({lng!r}d), 2)' for lat, lng in centres)})"
