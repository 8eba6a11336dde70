"""Clean places of the directory's companies, the market of each place, and alternatives nearby."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulstat.operators.history import latest_per_key
from haulstat.operators.ordering import join_same
from haulstat.operators.scorecards import one_score_each
from haulstat.sources.session import materialize

EARTH_RADIUS_KM = 6371.0


def tidy(value: str) -> Column:
    """A text without white space at its ends and with single spaces inside; NULL if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(value, r"(?U)\s+", " ")), F.lit(""))


def most_common(rows: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """The non-null ``value`` that most rows of each group of ``keys`` have; ties go to the smallest in binary order."""
    counted = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_rows"))
    return counted.groupBy(*keys).agg(F.min(F.struct(-F.col("_rows"), value))[value].alias(out))


def standardized_localities(profiles: DataFrame) -> DataFrame:
    """``google_id``, ``clean_state`` and ``clean_city`` of each company, by its latest profile.

    A missing full state name is taken from the companies that typed the same state.  Spellings of a city that differ in case or white
    space become the one that most of its companies use.  Accents matter.  What is missing or blank stays NULL.
    """
    current = latest_per_key(profiles.select("google_id", "scraped_at", "state", "us_state", "city"), "google_id", "scraped_at")
    places = materialize(current.select("google_id", F.lower(tidy("state")).alias("typed"), tidy("us_state").alias("us_state"), tidy("city").alias("city")))
    states = most_common(places.where("typed is not null"), ["typed"], "us_state", "usual_state")
    placed = places.join(states, "typed", "left").select(
        "google_id", F.coalesce("us_state", "usual_state").alias("clean_state"), "city", F.lower("city").alias("any_case")
    )
    cities = most_common(placed, ["clean_state", "any_case"], "city", "clean_city")
    return join_same(placed, cities, ["clean_state", "any_case"], "left").select("google_id", "clean_state", "clean_city")


def locality_report(localities: DataFrame, ranking: DataFrame, reviews: DataFrame) -> DataFrame:
    """Companies, mean score and share of bad reviews for the country, each state and each city.

    ``localities`` has a row for each company, and ``reviews`` a row for each review.  Reviews are summed for each company first, so
    a company with very many of them costs no more than others.  ``low_share`` is the share of reviews with 1 or 2 stars among those with stars.
    """
    stars = reviews.where("review_rating is not null").groupBy("google_id")
    counted = stars.agg(F.count("*").alias("reviews"), F.count_if(F.col("review_rating").isin(1, 2)).alias("low"))
    companies = materialize(localities.join(one_score_each(ranking), "google_id", "left").join(counted, "google_id", "left"))
    none = F.lit(None).cast("string")

    def level(name: str, *place: str) -> DataFrame:
        known = companies.dropna(subset=list(place)) if place else companies
        sums = known.groupBy(*place).agg(
            F.count("*").alias("companies"),
            F.count("bayesian_average").alias("rated_companies"),
            F.avg("bayesian_average").alias("mean_score"),
            F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"),
            F.try_divide(F.sum("low"), F.sum("reviews")).alias("low_share"),
        )
        columns = [F.col(c) if c in place else none.alias(c) for c in ("clean_state", "clean_city")]
        return sums.select(F.lit(name).alias("level"), *columns, "companies", "rated_companies", "mean_score", "reviews", "low_share")

    return level("country").unionByName(level("state", "clean_state")).unionByName(level("city", "clean_state", "clean_city"))


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    half_lat, half_lon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    chord = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))


def _cell(edge: float) -> Column:
    """The cube of a three-dimensional grid through the Earth that a point lies in: no seam at a pole or the date line."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return F.struct(*[F.floor(EARTH_RADIUS_KM * along / edge).cast("int").alias(axis) for axis, along in axes.items()])


def nearby_alternatives(profiles: DataFrame, ranking: DataFrame, *, radius_km: float = 80.0, k: int = 5) -> DataFrame:
    """The ``k`` best-scored other companies within ``radius_km`` of each company, ties (to six decimals) included.

    Companies without a valid position take no part.  Grid cells are so small that all companies of a cell are within reach
    of each other.  The ``k + 1`` best of a cell therefore bound what its companies can list, and only companies of
    cells around it that reach this bound are compared with them.  So the pairs grow with the companies, not with
    their square.  A cell with at most ``k`` scored companies has no bound and sees all companies around it.
    """
    edge = 0.99 * radius_km / math.sqrt(3)
    on_earth = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    current = latest_per_key(profiles.select("google_id", "scraped_at", "latitude", "longitude"), "google_id", "scraped_at")
    companies = materialize(
        current.where(on_earth & F.col("google_id").isNotNull())
        .join(one_score_each(ranking), "google_id", "left")
        .select("google_id", "latitude", "longitude", "bayesian_average", F.round("bayesian_average", 6).alias("score"), _cell(edge).alias("cell"))
    )
    scored = companies.where("score is not null")
    best_first = Window.partitionBy("cell").orderBy(F.desc("score"))
    leaders = scored.select("cell", "score", F.row_number().over(best_first).alias("place")).where(F.col("place") <= k + 1)
    bounds = leaders.where(F.col("place") == k + 1).select("cell", F.col("score").alias("bound"))

    steps = F.sequence(F.lit(-2), F.lit(2))
    around = companies.select("cell").distinct().join(bounds, "cell", "left")
    for axis in "xyz":
        around = around.withColumn(f"d{axis}", F.explode(steps))
    neighbour = F.struct(*[(F.col(f"cell.{axis}") + F.col(f"d{axis}")).alias(axis) for axis in "xyz"])
    around = around.select(F.col("cell").alias("home"), "bound", neighbour.alias("cell"))
    candidates = (
        scored.join(around, "cell")
        .where(F.col("bound").isNull() | (F.col("score") >= F.col("bound")))
        .select("home", F.col("google_id").alias("alternative_id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "bayesian_average", "score")
    )
    distance = distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    pairs = (
        companies.select("google_id", "latitude", "longitude", F.col("cell").alias("home"))
        .join(candidates, "home")
        .where(F.col("google_id") != F.col("alternative_id"))
        .withColumn("distance_km", distance)
        .where(F.col("distance_km") <= radius_km)
    )
    rank = F.rank().over(Window.partitionBy("google_id").orderBy(F.desc("score"))).cast("int")
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("google_id", "alternative_id", "rank", "distance_km", "bayesian_average")
