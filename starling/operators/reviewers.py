"""How reviewers rate, beside those who manage them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.hierarchy import chain_links, sums_above
from starling.operators.rows import materialize, one_per_key


def reviewer_rating_habits(reviews: DataFrame, authors: DataFrame, employees: DataFrame) -> DataFrame:
    """Per reviewer: number, mean and spread of their ratings, and the mean of the ratings by all managers above.

    Reviews without a rating or reviewer and those people wrote about themselves don't count. Managers
    above are all that the chain of managers leads to, until it ends or comes back; reviewers who are no
    employees have none. Every review by any of them weighs the same.
    """
    rated = one_per_key(reviews.where("base_rating is not null").select("review_id", "employee_id", "base_rating"), ["review_id"])
    written = rated.join(authors.where("reviewer_id is not null"), "review_id").where("not employee_id <=> reviewer_id")
    habits = materialize(
        written.groupBy("reviewer_id").agg(
            F.count("*").alias("reviews"),
            F.sum(F.col("base_rating").cast("decimal(28,3)")).cast("decimal(28,3)").alias("ratings"),
            F.stddev_pop(F.col("base_rating").cast("double")).alias("rating_spread"),
        ),
        "rating_habits",
    )
    own = habits.select(F.col("reviewer_id").alias("id"), "reviews", "ratings")
    people = chain_links(employees, "employee_id", "manager_id").join(own, "id", "left").na.fill(0, ["reviews", "ratings"])
    people = materialize(people.withColumn("people", F.lit(1).cast("bigint")), "reviewers")
    above = sums_above(people, ["people", "reviews", "ratings"])
    above = above.select(F.col("id").alias("reviewer_id"), "people", F.col("reviews").alias("_reviews"), F.col("ratings").alias("_ratings"))
    mean = lambda total, n: F.when(F.col(n) > 0, F.col(total).cast("double") / F.col(n))
    found = habits.join(above, "reviewer_id", "left").select(
        "reviewer_id",
        "reviews",
        mean("ratings", "reviews").alias("avg_rating"),
        "rating_spread",
        F.coalesce("people", F.lit(0)).cast("bigint").alias("managers_above"),
        mean("_ratings", "_reviews").alias("above_avg_rating"),
    )
    return found.withColumn("difference", F.col("avg_rating") - F.col("above_avg_rating"))
