"""Recommend items to users by what users of like taste rated highly.

Ratings less their mean are factorised: every user and every item gets a short vector, and a predicted rating
is the mean plus the product of two of them. Users are served in groups by how many items they have rated. A
user who rated 30 items is offered the best 10 + 32, which leaves at least 10 after the rated ones are taken
out. So no table of all users and items is ever written.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.operators.keyed import latest_per_key
from logloom.operators.records import RATING_LINES, parse_ratings
from logloom.session import checkpoint_root, scratch_path
from logloom.sources.tables import read_lines

FACTORS, SMOOTHING, ROUNDS = 8, 0.25, 10
HELD_OUT = 10  # one rating in so many tests the model


def _saved(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(ids: DataFrame, name: str, number: str) -> DataFrame:
    """Distinct values of the column ``name`` with whole numbers from 0, counted within each part and then shifted
    by the sizes of the parts before it, so no task sees all of them."""
    parts = _saved(ids.select(name).distinct().withColumn("at", F.monotonically_increasing_id()), "numbered")
    part, place = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    sizes = parts.groupBy(part.alias("part")).count()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("shift"))  # one row per part
    return parts.join(F.broadcast(shifts), part == F.col("part")).select(name, (F.col("shift") + place).cast("int").alias(number))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """The last rating of each item by each user: latest time, then highest line."""
    rows = ratings.select("user_id", "item_id", "rating", F.struct("ts", "line_id").alias("when"))
    return latest_per_key(rows, ["user_id", "item_id"], "when").select("user_id", "item_id", "rating")


def fit(ratings: DataFrame, mean: float, factors: int = FACTORS, smoothing: float = SMOOTHING) -> ALSModel:
    """Factorise ``rating`` less ``mean`` by ``user`` and ``item`` (whole numbers)."""
    checkpoint_root(ratings.sparkSession)
    als = ALS(rank=factors, regParam=smoothing, maxIter=ROUNDS, userCol="user", itemCol="item", ratingCol="above", seed=1)
    return als.fit(ratings.select("user", "item", (F.col("rating") - mean).cast("float").alias("above")))


def held_out_errors(ratings: DataFrame) -> tuple[float | None, float | None]:
    """Root mean squared errors on a tenth of the ratings: of a model of the others, and of always predicting the
    others' mean. Users and items that only the tenth has get the mean. NULL if either part is empty."""
    tested = F.pmod(F.xxhash64("user", "item"), F.lit(HELD_OUT)) == 0
    rest, tenth = ratings.where(~tested), ratings.where(tested)
    mean = rest.agg(F.avg("rating")).first()[0]
    if mean is None:
        return None, None
    predicted = F.lit(mean) + F.coalesce(F.nanvl("prediction", F.lit(0.0)), F.lit(0.0))
    error = lambda guess: F.sqrt(F.avg(F.pow(F.col("rating") - guess, 2)))
    return tuple(fit(rest, mean).transform(tenth).agg(error(predicted), error(F.lit(mean))).first())


def recommend(ratings: DataFrame, model: ALSModel, mean: float, k: int) -> DataFrame:
    """The ``k`` items with the highest prediction that each ``user`` hasn't rated: ``user``, ``item``, ``predicted``, ``rank``."""
    rated = _saved(ratings.groupBy("user").agg(F.ceil(F.log2(F.count("*"))).cast("int").alias("level")), "rated")
    levels = [r.level for r in rated.select("level").distinct().orderBy("level").collect()]  # one per power of two
    offers = [model.recommendForUserSubset(rated.where(F.col("level") == level), k + 2 ** level) for level in levels]
    every = _saved(_union(offers).select("user", F.explode("recommendations").alias("r")).select("user", "r.item", "r.rating"), "offers")
    order = Window.partitionBy("user").orderBy(F.desc("rating"), "item")
    return (every.join(ratings.select("user", "item"), ["user", "item"], "left_anti")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("user", "item", (F.col("rating") + F.lit(mean)).alias("predicted"), "rank"))


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole


def recommend_items(ratings: DataFrame, k: int = 10) -> DataFrame:
    """``k`` new items for every user with a rating (fewer if fewer remain): ``user_id, rank, item_id, predicted`` and
    the held-out errors ``rmse`` and ``rmse_mean``, which are the same on all rows.

    ``ratings`` has ``user_id, item_id, rating, ts, line_id``; of several ratings of an item by a user the last counts."""
    spark = ratings.sparkSession
    current = _saved(current_ratings(ratings), "ratings")
    users, items = numbered(current, "user_id", "user"), numbered(current, "item_id", "item")
    rows = _saved(current.join(users, "user_id").join(items, "item_id").select("user", "item", "rating"), "numbered-ratings")
    mean = rows.agg(F.avg("rating")).first()[0]
    if mean is None:
        return spark.createDataFrame([], "user_id string, rank int, item_id string, predicted double, rmse double, rmse_mean double")
    rmse, rmse_mean = held_out_errors(rows)
    found = recommend(rows, fit(rows, mean), mean, k)
    return (found.join(users, "user").join(items, "item")
            .select("user_id", "rank", "item_id", "predicted", F.lit(rmse).cast("double").alias("rmse"), F.lit(rmse_mean).cast("double").alias("rmse_mean")))


def recommend_items_job(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Ten items for each user of the rating files, with the error of a model tested on held-out ratings."""
    return recommend_items(parse_ratings(read_lines(spark, source_dir, "rating_lines", schema=RATING_LINES)), k)
