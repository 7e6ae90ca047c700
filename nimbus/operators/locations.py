"""Finding locations: by name, by watchlist and by nearest place to a point."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.functions.geo import cell_edge, grid_cell, haversine_km, neighbour_cells
from nimbus.functions.timefmt import safe_zone
from nimbus.operators.sequences import latest_until

DEFAULT_RADIUS_KM = 50.0
# The nearest place is first looked for within this share of the radius.
CLOSE = 0.1


def name_key(name: Column) -> Column:
    """Case-insensitive (Unicode lower case) match key, surrounding spaces trimmed."""
    return F.lower(F.trim(name))


def city_search(current: DataFrame, name) -> DataFrame:
    """Current rows whose name equals ``name`` ignoring case; empty or null matches nothing."""
    if name is None or not str(name).strip(" "):
        return current.filter(F.lit(False))
    return current.filter(name_key(F.col("name")) == name_key(F.lit(str(name))))


def watchlist_weather(current: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Current rows whose name equals some watchlist title ignoring case; each once."""
    titles = watchlist.select(name_key(F.col("title")).alias("_k")).filter(F.col("_k").isNotNull())
    return current.join(titles, name_key(current["name"]) == titles["_k"], "left_semi")


def _search(points: DataFrame, places: DataFrame, max_km: float) -> DataFrame:
    """Fill ``best``, the nearest place within ``max_km``, for the points that have none yet.

    Places lie under their own grid cell and points are looked up in the 27
    cells around them, so the join is an equi-join of nearby pairs.  The places
    are not multiplied, so the planner judges rightly whether to broadcast them.
    """
    edge = cell_edge(max_km)
    cells = points.select("*", F.explode_outer(
        F.when(F.col("best").isNull(), neighbour_cells(F.col("qlat"), F.col("qlon"), edge))).alias("cell"))
    pl = places.select("location_id", "name", F.col("lat").alias("plat"), F.col("lon").alias("plon"),
                       grid_cell(F.col("lat"), F.col("lon"), edge).alias("cell"))
    pairs = cells.join(pl, "cell", "left").withColumn(
        "distance_km", haversine_km(F.col("qlat"), F.col("qlon"), F.col("plat"), F.col("plon")))
    # min_by skips rows whose ordering is null, so places out of range never win.
    nearest = F.min_by(F.struct("location_id", "name", "distance_km", "plat", "plon"),
                       F.when(F.col("distance_km") <= max_km, F.struct("distance_km", "location_id")))
    return pairs.groupBy("qlat", "qlon").agg(F.coalesce(F.first("best"), nearest).alias("best"))


def nearest_places(points: DataFrame, places: DataFrame,
                   max_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Per point (``request_id, lat, lon``), the nearest place within ``max_km``.

    Ties go to the lowest ``location_id``.  Points with no place in range get
    null place columns.  Each distinct point is searched once, in small cells
    first: in a dense city most points find their place there and are never
    paired with the whole city.
    """
    pts = points.select("request_id", F.col("lat").alias("qlat"), F.col("lon").alias("qlon"))
    empty = F.lit(None).cast("struct<location_id: bigint, name: string, distance_km: double, "
                             "plat: double, plon: double>")
    found = pts.select("qlat", "qlon").distinct().withColumn("best", empty)
    for radius in (max_km * CLOSE, max_km):
        found = _search(found, places, radius)
    return pts.join(found, ["qlat", "qlon"], "left").select("request_id", "qlat", "qlon", "best.*")


def weather_at_point(requests: DataFrame, places: DataFrame, current: DataFrame,
                     max_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Each point request resolved to its nearest place and that place's current weather."""
    pts = requests.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    near = nearest_places(pts, places, max_km)
    cur = current.select(F.col("lat").alias("plat"), F.col("lon").alias("plon"), "temp",
                         "details", "dt")
    return near.join(cur, ["plat", "plon"], "left").select(
        "request_id", "location_id", "name", "distance_km", "temp", "details", "dt")


def resolve_requests(requests: DataFrame, places: DataFrame,
                     max_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Every request with how it resolves: one row per (request, place), or one
    row with null place.

    Columns ``request_id, units, kind, location_id, plat, plon``; ``kind`` is
    ``name`` (q set after trimming), ``point`` (both coordinates, no name) or
    ``none``.  q is checked before the point.
    """
    has_q = F.coalesce(F.trim(F.col("q")) != "", F.lit(False))
    has_pt = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    r = requests.select("request_id", "q", "lat", "lon", "units",
                        F.when(has_q, "name").when(has_pt, "point").otherwise("none").alias("kind"))
    by_name = r.filter(F.col("kind") == "name")
    pl = places.select("location_id", name_key(F.col("name")).alias("_k"),
                       F.col("lat").alias("plat"), F.col("lon").alias("plon"))
    named = by_name.join(pl, name_key(by_name["q"]) == pl["_k"], "left").select(
        "request_id", "units", "kind", "location_id", "plat", "plon")
    by_point = r.filter(F.col("kind") == "point")
    near = nearest_places(by_point, places, max_km).select("request_id", "location_id", "plat",
                                                           "plon")
    pointed = by_point.select("request_id", "units", "kind").join(near, "request_id", "left")
    nothing = r.filter(F.col("kind") == "none").select(
        "request_id", "units", "kind", F.lit(None).cast("bigint").alias("location_id"),
        F.lit(None).cast("double").alias("plat"), F.lit(None).cast("double").alias("plon"))
    return named.unionByName(pointed).unionByName(nothing)


def place_directory_check(places: DataFrame, current: DataFrame,
                          forecast_coords: DataFrame) -> DataFrame:
    """Per place, what can go wrong when it is reported on.

    ``zone_known``: its time zone is a known region id (else local times are
    null); ``observed`` / ``forecasted``: its exact coordinate has current
    conditions / a landed forecast (both are needed for a report);
    ``name_shared``: another place has the same name ignoring case, so a name
    search returns several places.  ``current`` and ``forecast_coords`` hold
    one row per coordinate, so every join here is on small per-key tables.
    """
    obs_c = current.select("lat", "lon").distinct().withColumn("_obs", F.lit(True))
    fc_c = forecast_coords.select("lat", "lon").distinct().withColumn("_fc", F.lit(True))
    names = places.groupBy(name_key(F.col("name")).alias("_k")).agg(
        F.count(F.lit(1)).alias("_same"))
    p = places.select("location_id", "name", "country", "lat", "lon", "timezone",
                      name_key(F.col("name")).alias("_k"))
    j = (p.join(obs_c, ["lat", "lon"], "left").join(fc_c, ["lat", "lon"], "left")
         .join(names, "_k", "left"))
    return j.select(
        "location_id", "name", "country", "timezone",
        safe_zone(F.col("timezone")).isNotNull().alias("zone_known"),
        F.coalesce(F.col("_obs"), F.lit(False)).alias("observed"),
        F.coalesce(F.col("_fc"), F.lit(False)).alias("forecasted"),
        (F.coalesce(F.col("_same"), F.lit(1)) > 1).alias("name_shared"))


def request_time_weather(resolution: DataFrame, requests: DataFrame, observed: DataFrame) -> DataFrame:
    """The weather that was valid when each request was made, per place that it resolves to.

    ``resolution`` has rows of :func:`resolve_requests`, ``observed`` one row per
    coordinate and reading time.  Only the reading time decides: a reading that
    arrived late still counts, one taken after the request never does.  Without a
    reading the weather is null.
    """
    asked = (resolution.where("location_id IS NOT NULL").select("request_id", "location_id", F.col("plat").alias("lat"),
                                                               F.col("plon").alias("lon"))
             .join(requests.select("request_id", F.unix_seconds("requested_at").alias("asked_at")), "request_id"))
    readings = ("temp", "humidity", "speed", "details")
    return latest_until(asked, observed, ["lat", "lon"], "asked_at", carry=readings).select(
        "request_id", "location_id", "dt", (F.col("asked_at") - F.col("dt")).alias("age_seconds"), *readings)
