"""Customer and seller geography reports, based on one location per zip prefix."""

from pyspark.sql import DataFrame

from martwright.functions.expressions import aliased_columns
from martwright.functions.geo import distance_km, pad_zip_prefix, is_valid_coordinate
from martwright.operators.joins import DetailTable, join_details, lookup
from martwright.operators.proximity import join_within_distance
from martwright.operators.spelling import fuzzy_match_names
from martwright.operators.windows import group_size, row_number, with_window_columns
from martwright.plans.dimensions import geolocation_dimension
from martwright.plans.silver import Silver
from martwright.reports.orders import compute_item_totals
from martwright.storage.scratch import materialize

_ROUTE_DISTANCE_EXPR = f"{distance_km('seller_lat', 'seller_lng', 'customer_lat', 'customer_lng')} AS distance_km"


def materialize_address_points(silver: Silver) -> DataFrame:
    """Materialize the distinct address points for reuse and return those with valid coordinates."""
    points = geolocation_dimension(silver).toDF(
        "zip_code_prefix", "lat", "lng", "city", "state"
    )
    # Filter after materializing, since predicate pushdown would parse every coordinate twice.
    return materialize(points, "address-points").filter(
        is_valid_coordinate("lat", "lng")
    )


def compute_zip_locations(points: DataFrame) -> DataFrame:
    """Compute each zip prefix's point count and exact median coordinates, which are robust to outliers.

    Uses ranking because Spark's ``median`` would buffer all values of a prefix in one task's memory.
    """
    # The hash is a tiebreaker, so many points with the same latitude can be split across partitions.
    coordinates = points.selectExpr(
        "zip_code_prefix",
        "posexplode(array(lat, lng)) AS (axis, degrees)",
        "hash(lat, lng) AS tie",
    )
    partition_by = ["zip_code_prefix", "axis"]
    order_by = ["degrees", "tie"]
    ranked = with_window_columns(
        coordinates, partition_by, order_by, place=row_number(), size=group_size()
    )
    return (
        ranked.filter("2 * place BETWEEN size AND size + 2")
        .groupBy("zip_code_prefix")
        .agg(
            *aliased_columns(
                point_count="max(size)",
                lat="avg(degrees) FILTER (WHERE axis = 0)",
                lng="avg(degrees) FILTER (WHERE axis = 1)",
            )
        )
    )


def compute_zip_names(points: DataFrame) -> DataFrame:
    """Return the most frequent city and state per zip prefix, chosen independently. Ties go to the lowest name."""
    mode_template = "min_by(name, struct(-uses, name)) FILTER (WHERE part = {})"
    return (
        points.selectExpr(
            "zip_code_prefix", "posexplode(array(city, state)) AS (part, name)"
        )
        .filter("name != ''")
        .groupBy("zip_code_prefix", "part", "name")
        .agg(*aliased_columns(uses="count(*)"))
        .groupBy("zip_code_prefix")
        .agg(
            *aliased_columns(
                city=mode_template.format(0), state=mode_template.format(1)
            )
        )
    )


def build_zip_lookup(silver: Silver) -> DataFrame:
    """Build a lookup table with one location, city and state per zip prefix, so joins to it do not fan out."""
    points = materialize_address_points(silver)
    return compute_zip_locations(points).join(
        compute_zip_names(points), "zip_code_prefix", "left"
    )


def standardize_cities(silver: Silver) -> DataFrame:
    """Match each customer city spelling to a known city in the same state, within an edit distance of two."""
    spellings = (
        silver.rows("customers")
        .groupBy("customer_state", "customer_city")
        .agg(*aliased_columns(customer_rows="count(*)"))
    )
    known_cities = (
        compute_zip_names(materialize_address_points(silver))
        .selectExpr("state AS customer_state", "city AS known_name")
        .dropna()
    )
    matched = fuzzy_match_names(
        spellings, "customer_city", known_cities, within=["customer_state"]
    )
    return matched.withColumnRenamed("known_name", "standard_city")


def materialize_zip_locations(silver: Silver) -> DataFrame:
    return materialize(
        compute_zip_locations(materialize_address_points(silver)).drop("point_count"),
        "zip-locations",
    )


def geocode_by_zip(silver: Silver, entity: str, locations: DataFrame) -> DataFrame:
    """Return the id, state and zip prefix coordinates (null if unknown) of every ``customer`` or ``seller``."""
    prefix_expr = f"{pad_zip_prefix(f'{entity}_zip_code_prefix')} AS zip_code_prefix"
    entities, entity_scan = (
        df.selectExpr("*", prefix_expr)
        for df in (silver.unique(f"{entity}s"), silver.scan(f"{entity}s"))
    )
    return lookup(entities, locations, "zip_code_prefix", like=entity_scan).selectExpr(
        f"{entity}_id",
        f"{entity}_state",
        f"lat AS {entity}_lat",
        f"lng AS {entity}_lng",
    )


def compute_shipment_distances(silver: Silver) -> DataFrame:
    """Compute item count, freight and distance (null if either location is unknown) per order and seller."""
    origins, destinations = _geocode_route_endpoints(
        silver.unique("orders").select("order_id", "customer_id"), silver
    )
    routes = lookup(
        origins,
        destinations,
        "order_id",
        spread_by=["seller_id"],
        like=silver.scan("order_items"),
    )
    return routes.selectExpr(
        "order_id", "seller_id", "item_count", "freight", _ROUTE_DISTANCE_EXPR
    )


def build_shipments(orders: DataFrame, silver: Silver) -> DataFrame:
    """Return item totals, states and distance per order and seller. An order without items gets one row with nulls."""
    origins, destinations = _geocode_route_endpoints(orders, silver)
    routes = join_details(
        destinations,
        [DetailTable(origins, "seller_id", like=silver.scan("order_items"))],
        "order_id",
    )
    return routes.selectExpr(
        "* EXCEPT (seller_lat, seller_lng, customer_lat, customer_lng)",
        _ROUTE_DISTANCE_EXPR,
    )


def _geocode_route_endpoints(
    orders: DataFrame, silver: Silver
) -> tuple[DataFrame, DataFrame]:
    """Return shipments joined to seller locations and orders joined to customer locations."""
    locations = materialize_zip_locations(silver)
    sellers, customers = (
        geocode_by_zip(silver, entity, locations) for entity in ("seller", "customer")
    )
    shipments = compute_item_totals(silver, "seller_id")
    return (
        lookup(
            shipments,
            sellers,
            "seller_id",
            spread_by=["order_id"],
            like=silver.scan("order_items"),
        ),
        lookup(
            orders,
            customers,
            "customer_id",
            spread_by=["order_id"],
            like=silver.scan("orders"),
        ),
    )


def find_nearby_sellers(silver: Silver, radius_km: float = 50) -> DataFrame:
    """Count the sellers within ``radius_km`` of each zip prefix and find the nearest. Ties go to the lowest id."""
    locations = materialize_zip_locations(silver)
    seller_sites = (
        geocode_by_zip(silver, "seller", locations)
        .filter("seller_lat IS NOT NULL")
        .groupBy(*aliased_columns(site_lat="seller_lat", site_lng="seller_lng"))
        .agg(*aliased_columns(sellers="count(*)", seller_id="min(seller_id)"))
    )
    coverage = (
        join_within_distance(locations, seller_sites, radius_km)
        .groupBy("zip_code_prefix")
        .agg(
            *aliased_columns(
                sellers="sum(sellers)", nearest="min(struct(distance_km, seller_id))"
            )
        )
    )
    return locations.join(coverage, "zip_code_prefix", "left").selectExpr(
        "zip_code_prefix",
        "coalesce(sellers, 0) AS sellers_nearby",
        "nearest.seller_id AS nearest_seller_id",
        "nearest.distance_km AS nearest_km",
    )
