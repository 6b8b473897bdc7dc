"""Association rules between the interests of users."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.parsing import whole_number
from strata.functions.text import normalized_tag
from strata.operators.sinks import cut_lineage

USERS_PER_RULE = 1000  # one user in this many must hold all interests of a rule


def interest_sets(profiles: DataFrame) -> DataFrame:
    """Each different set of interests with the number of users who have exactly this set."""
    held = (profiles.select(whole_number("user_id").alias("user_id"),
                            F.explode("category").alias("interest"))
            .select("user_id", normalized_tag("interest").alias("interest")).dropna())
    return (held.groupBy("user_id").agg(F.array_sort(F.collect_set("interest")).alias("interests"))
            .groupBy("interests").agg(F.count(F.lit(1)).alias("users")))


def association_rules(profiles: DataFrame) -> DataFrame:
    """Rules "who has one interest, or two, also has another", with confidence and lift.

    Users with the same interests are counted together first. Pairs are formed only from frequent
    interests and triples only from frequent pairs, as no rarer one can be part of a frequent triple.
    """
    sets = cut_lineage(interest_sets(profiles))
    total = sets.agg(F.sum("users")).first()[0] or 0

    def frequent(grown: DataFrame, *items: str) -> DataFrame:
        return cut_lineage(grown.groupBy(*items).agg(F.sum("users").alias("users"))
                           .where(F.col("users") * USERS_PER_RULE >= total))

    def grow(sets_: DataFrame, after: str, name: str) -> DataFrame:
        """Add a later interest of the same set to each row."""
        return sets_.withColumn(name, F.explode(F.filter("interests", lambda i: i > F.col(after))))

    ones = sets.withColumn("a", F.explode("interests"))
    singles = frequent(ones, "a")
    twos = grow(ones.join(singles.select("a"), "a", "left_semi"), "a", "b")
    pairs = frequent(twos, "a", "b")
    triples = frequent(grow(twos.join(pairs.select("a", "b"), ["a", "b"], "left_semi"), "b", "c"),
                       "a", "b", "c")

    def rules(found: DataFrame, first: str, second: str | None, then: str) -> DataFrame:
        return found.select(F.col(first).alias("if_interest"),
                            (F.col(second) if second else F.lit(None).cast("string")).alias("and_interest"),
                            F.col(then).alias("then_interest"), "users")

    single = singles.select(F.col("a").alias("if_interest"), F.col("users").alias("condition_users"))
    both = pairs.select(F.col("a").alias("if_interest"), F.col("b").alias("and_interest"),
                        F.col("users").alias("condition_users"))
    one_condition = rules(pairs, "a", None, "b").unionByName(rules(pairs, "b", None, "a")).join(
        single, "if_interest")
    two_conditions = reduce(DataFrame.unionByName, [
        rules(triples, *order) for order in (("a", "b", "c"), ("a", "c", "b"), ("b", "c", "a"))]).join(
        both, ["if_interest", "and_interest"])
    then = singles.select(F.col("a").alias("then_interest"), F.col("users").alias("then_users"))
    confidence = F.col("users") / F.col("condition_users")
    return (one_condition.unionByName(two_conditions).join(then, "then_interest")
            .select("if_interest", "and_interest", "then_interest", "users",
                    confidence.alias("confidence"),
                    (confidence / (F.col("then_users") / F.lit(total))).alias("lift")))
