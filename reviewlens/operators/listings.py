"""Places that are listed more than once under different ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.base import distinct_businesses
from reviewlens.operators.components import connected_components
from reviewlens.operators.geo import located, radius_candidates

LISTING_MILES = 0.1


def compared_name(name: Column | str) -> Column:
    """A name in lower case with nothing but its letters and decimal digits."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", "")


def _halves(name: str) -> Column:
    """Keys of which any two names share one if a single edit turns one into the other.

    An edit leaves the part before or after it alone, and the longer of these
    has at least half the characters of the shorter name.  A name may be the
    shorter one, or have one character more than the other.
    """
    keys = []
    for shorter in (F.length(name), F.length(name) - 1):
        half = F.floor(shorter / 2).cast("int")
        keys += [F.xxhash64(shorter, F.lit(side), cut(F.col(name), half)) for side, cut in (("start", F.left), ("end", F.right))]
    return F.array_distinct(F.array(*keys))


def duplicate_listings(business: DataFrame, miles: float = LISTING_MILES) -> DataFrame:
    """``business_id, listing_id, listings``: the group of listings that each business belongs to.

    Two listings match within ``miles`` if their compared names differ by at most
    one inserted, removed or replaced character; chains of matches form a group,
    named by its smallest id.  Without a name or coordinates a business stays
    alone.  Listings with one name at one point are joined before any comparison,
    and only names that share a half are compared with those near them.
    """
    rows = distinct_businesses(business, ["name", "latitude", "longitude"]).withColumn("name", compared_name("name"))
    spot = ["name", "latitude", "longitude"]
    places = located(rows).where("name != ''").groupBy(*spot).agg(F.min("business_id").alias("place_id"))
    near = radius_candidates(places.withColumn("half", F.explode(_halves("name"))), miles, "place_id", ["name"], ["half"])
    links = near.where((F.col("place_id_a") < F.col("place_id_b")) & (F.levenshtein("name_a", "name_b", 1) >= 0))
    groups = connected_components(links.select("place_id_a", "place_id_b").distinct())
    named = places.join(groups, F.col("place_id") == F.col("node"), "left").select(
        *spot, F.coalesce("component", "place_id").alias("listing_id"))
    found = rows.join(named, spot, "left").select("business_id", F.coalesce("listing_id", "business_id").alias("listing_id"))
    return found.join(found.groupBy("listing_id").agg(F.count(F.lit(1)).alias("listings")), "listing_id").select(
        "business_id", "listing_id", "listings")
