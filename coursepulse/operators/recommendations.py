"""Course recommendations from what buyers of the same courses bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Overlaps are rounded to this many parts of one.
PARTS = 1_000_000


def recommend_courses(purchases: DataFrame, per_user: int = 3) -> DataFrame:
    """Up to ``per_user`` courses for each buyer that they don't own yet, best first.

    ``purchases`` has ``user_id`` and ``course_id``; repeated purchases count once. Two courses overlap by
    the share of their buyers who bought both, rounded half up to six decimals. A course scores the sum
    of its overlaps with the buyer's courses; ties go to the smaller course id.

    Buyers who own the same courses get the same recommendations. So everything is computed per
    distinct set of courses, of which there are far fewer than buyers, and joined to the buyers at the end.
    """
    owned = purchases.dropna(subset=["user_id", "course_id"]).groupBy("user_id").agg(
        F.array_sort(F.collect_set("course_id")).alias("owned"))
    sets = owned.groupBy("owned").agg(F.count(F.lit(1)).alias("buyers"))
    one = sets.select("owned", "buyers", F.explode("owned").alias("course"))
    sizes = one.groupBy("course").agg(F.sum("buyers").alias("n"))
    both = (one.select("course", "buyers", F.explode("owned").alias("other")).where("course != other")
            .groupBy("course", "other").agg(F.sum("buyers").alias("both")))
    either = F.col("n") + F.col("n_other") - F.col("both")
    overlaps = (both.join(sizes, "course").join(sizes.select(F.col("course").alias("other"), F.col("n").alias("n_other")), "other")
                .withColumn("either", either)
                .selectExpr("course", "other", f"(2 * {PARTS} * both + either) DIV (2 * either) AS overlap"))
    scores = (one.join(overlaps, "course").where(~F.array_contains("owned", F.col("other")))
              .groupBy("owned", "other").agg(F.sum("overlap").alias("score")).where("score > 0"))
    best = Window.partitionBy("owned").orderBy(F.desc("score"), "other")
    chosen = scores.withColumn("recommendation_rank", F.row_number().over(best)).where(F.col("recommendation_rank") <= per_user)
    return owned.join(chosen, "owned").select(
        "user_id", "recommendation_rank", F.col("other").alias("course_id"),
        (F.col("score").cast("decimal(20,0)") / PARTS).cast("decimal(38,6)").alias("score"))
