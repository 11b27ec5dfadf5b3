"""Reviewer-account statistics from the reviewer table.

Elite years arrive packed as "2014,2015"; the year 2020 is sometimes split
into "20,20", which is read back as 2020.  Friend lists are packed user ids
joined by ", ", or the word "None".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import split_list
from reviewlens.operators.base import current_reviews
from reviewlens.session import cut_lineage


def elite_years(reviewer: DataFrame) -> DataFrame:
    """One ``(user_id, year)`` row per distinct elite year of each reviewer."""
    padded = F.concat(F.lit(","), F.col("elite"), F.lit(","))
    # Applied twice so that adjacent occurrences, which share a comma, are all fixed.
    fixed = F.regexp_replace(F.regexp_replace(padded, ",20,20,", ",2020,"), ",20,20,", ",2020,")
    items = reviewer.where(F.col("elite").isNotNull()).select(
        "user_id", F.explode(F.array_distinct(F.split(fixed, ","))).alias("item"))
    return items.where(F.col("item") != "").select(
        "user_id", F.col("item").try_cast("int").alias("year")).where(F.col("year").isNotNull())


def elite_reviewers_per_year(reviewer: DataFrame) -> DataFrame:
    """Distinct reviewers holding elite status in each year, by year."""
    once = elite_years(reviewer).dropDuplicates(["user_id", "year"])
    return once.groupBy("year").agg(F.count(F.lit(1)).alias("reviewers")).orderBy("year")


def friend_edges(reviewer: DataFrame) -> DataFrame:
    """Distinct ``(user_id, friend_id)`` pairs from the packed friend lists.

    "None" and empty lists give no pairs; empty items are skipped.
    """
    listed = reviewer.where(F.col("friends").isNotNull() & (F.col("friends") != "None"))
    items = listed.select("user_id", F.explode(split_list("friends")).alias("friend_id"))
    return items.where(F.col("friend_id") != "").dropDuplicates(["user_id", "friend_id"])


def friend_degree(reviewer: DataFrame) -> DataFrame:
    """Per reviewer: listed friends and how many of them are known reviewers.

    One pass over the friend lists: each pair looks up whether the friend is a
    reviewer, and both counts come from one aggregation.
    """
    ids = reviewer.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("known_id")).distinct()
    pairs = friend_edges(reviewer).join(ids, F.col("friend_id") == F.col("known_id"), "left")
    counts = pairs.groupBy("user_id").agg(F.count("friend_id").alias("friends"),
                                          F.count("known_id").alias("known_friends"))
    users = reviewer.select("user_id").distinct()
    return users.join(counts, "user_id", "left").select(
        "user_id", F.coalesce("friends", F.lit(0)).cast("bigint").alias("friends"),
        F.coalesce("known_friends", F.lit(0)).cast("bigint").alias("known_friends"))


def tenure_activity(reviewer: DataFrame, review: DataFrame, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Years of membership at ``as_of`` and current reviews written before it, per reviewer.

    A year has 365 days.  ``reviews_per_year`` is NULL for accounts opened at
    ``as_of`` or later.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    written = (current_reviews(review, ["user_id", "date"]).where(F.col("user_id").isNotNull() & (F.col("date") < now))
               .groupBy("user_id").agg(F.count(F.lit(1)).alias("reviews")))
    years = F.timestamp_diff("MICROSECOND", F.col("member_since"), now) / F.lit(365 * 86400e6)
    return (reviewer.select("user_id", years.alias("tenure_years")).join(written, "user_id", "left")
            .select("user_id", "tenure_years", F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"))
            .withColumn("reviews_per_year", F.when(F.col("tenure_years") > 0, F.col("reviews") / F.col("tenure_years"))))


def influence(reviewer: DataFrame, damping: float = 0.85, tolerance: float = 1e-5, max_rounds: int = 200) -> DataFrame:
    """PageRank of every reviewer in the network of friend lists.

    A link runs from a reviewer to each distinct other known reviewer they
    list (``listed_by`` counts them at the receiver).  Who lists nobody known
    shares their score evenly among all.  Rounds go on until no score changes
    by more than ``tolerance`` of itself.  Each round is written to the shared
    checkpoint folder, so a lost executor repeats one round at most.
    """
    ids = reviewer.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    listed = reviewer.select("user_id", F.explode(F.split("friends", ",")).alias("friend"))
    links = cut_lineage(
        listed.select("user_id", F.trim("friend").alias("friend")).where("friend != user_id").distinct()
        .join(ids.select(F.col("user_id").alias("friend")), "friend", "left_semi"))
    sent = links.groupBy("user_id").agg(F.count(F.lit(1)).alias("links"))
    received = links.groupBy(F.col("friend").alias("user_id")).agg(F.count(F.lit(1)).alias("listed_by"))
    n = ids.count()
    nodes = ids.join(sent, "user_id", "left").join(received, "user_id", "left").select(
        "user_id", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("listed_by", F.lit(0)).alias("listed_by"))
    scores = cut_lineage(nodes.withColumn("score", F.lit(1.0 / max(n, 1))).withColumn("change", F.lit(1.0)))
    for _ in range(max_rounds):
        state = scores.agg(F.max("change").alias("change"),
                           F.sum(F.when(F.col("links") == 0, F.col("score"))).alias("unlinked")).first()
        if state["change"] is None or state["change"] <= tolerance:
            break
        base = (1 - damping) / n + damping * (state["unlinked"] or 0.0) / n
        share = F.try_divide("score", "links").alias("share")  # reviewers without links have none to give
        shares = (links.join(scores.where("links > 0").select("user_id", share), "user_id")
                  .groupBy(F.col("friend").alias("user_id")).agg(F.sum("share").alias("share")))
        moved = scores.withColumnRenamed("score", "old").drop("change").join(shares, "user_id", "left").withColumn(
            "score", F.lit(base) + damping * F.coalesce("share", F.lit(0.0)))
        scores = cut_lineage(moved.select("user_id", "links", "listed_by", "score",
                                          (F.abs(F.col("score") - F.col("old")) / F.col("score")).alias("change")))
    return scores.select("user_id", "listed_by", "score")
