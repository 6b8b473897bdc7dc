"""How quality filters overlap, and what each costs, over every order of applying them.

A filter that runs after others only removes what those have left, so its count alone says
little. Documents are first counted by the set of filters they fail. Each such cell then
folds across all orders at once, so the texts are read once, not once for each order.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

FILTERS = "ABCDE"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]

#: The same result in DuckDB SQL over views ``documents`` and ``labels``.
FILTER_AUDIT_SQL = r"""
with texts as (
  select doc_id, coalesce(lang, '') as part, coalesce(text, '') as text,
         list_filter(string_split_regex(coalesce(text, ''), '[\x20\x09-\x0D]+'),
                     lambda w: w <> '') as words
  from documents
), failures as (
  select doc_id, part, concat(
    case when len(words) < 100 then 'A' end,
    case when 100 * len(list_distinct(words)) < 80 * len(words) then 'B' end,
    case when 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text) then 'C' end,
    case when regexp_matches(text, '[#$%&*|]') then 'D' end,
    case when doc_id > min(doc_id) over (partition by text) then 'E' end) as failed
  from texts
), marks as (
  select doc_id, bool_or(quality = 1) as good, bool_or(toxic = 1) as toxic from labels group by doc_id
), cells as (
  select part, failed, count(*) as n, count(*) filter (good) as good, count(*) filter (toxic) as toxic
  from failures left join marks using (doc_id) group by part, failed
), letters as (
  select unnest(['A', 'B', 'C', 'D', 'E']) as l
), orders as (
  select a.l || b.l || c.l || d.l || e.l as filter_order
  from letters a, letters b, letters c, letters d, letters e
  where len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5
), steps as (
  select filter_order, step, filter_order[step] as f, filter_order[1:step - 1] as before
  from orders, range(1, 6) as numbers(step)
), folded as (
  select *, contains(failed, f) as fails,
         failed <> '' and regexp_matches(before, '[' || failed || ' ]') as gone
  from cells, steps
), summed as (
  select part, filter_order, step, f,
         sum(n) filter (not fails and not gone) as kept, sum(n) filter (fails and not gone) as removed,
         sum(n) filter (fails and gone) as redundant, sum(n) filter (failed = f) as unique_fails,
         sum(good) filter (fails and not gone) as good_lost,
         sum(toxic) filter (fails and not gone) as toxic_lost
  from folded group by all
)
select part, filter_order, step::int as step, coalesce(kept, 0)::bigint as kept,
       coalesce(removed, 0)::bigint as removed, coalesce(redundant, 0)::bigint as redundant,
       coalesce(unique_fails, 0)::bigint as unique_fails, coalesce(good_lost, 0)::bigint as good_lost,
       coalesce(toxic_lost, 0)::bigint as toxic_lost,
       coalesce(sum(removed) over (partition by part, f), 0)::bigint as shapley
from summed
"""


def _failed_by_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, ``digest`` of the text, and the filters ``failed`` but for copies."""
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"),
                        F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    n_words, n_distinct = F.size("words"), F.size(F.array_distinct("words"))
    n_points = F.length("text")
    capitals = n_points - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    failed = F.concat_ws(
        "",
        F.when(n_words < 100, "A"),
        F.when(100 * n_distinct < 80 * n_words, "B"),
        F.when(100 * capitals > 10 * n_points, "C"),
        F.when(F.col("text").rlike("[#$%&*|]"), "D"),
    )
    # A row without an id is no copy of another, so it gets no digest to share.
    digest = F.when(F.col("doc_id").isNotNull(), F.unhex(F.sha2("text", 256)))
    return texts.select("doc_id", "part", digest.alias("digest"), failed.alias("failed"))


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by ``part`` and the filters they ``failed``: ``n``, ``good``, ``toxic``.

    Copies of a text fail the same filters, so they are counted together before the first of
    them is told from the rest. However often a text is copied, it leaves a few rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"),
                                         F.max(F.col("toxic") == 1).alias("toxic"))
    rows = (_failed_by_text(docs).groupBy("doc_id", "part", "digest", "failed")
            .agg(F.count(F.lit(1)).alias("n")).join(marks, "doc_id", "left"))
    texts = (rows.groupBy("digest", "part", "failed", "good", "toxic")
             .agg(F.sum("n").alias("n"), F.min("doc_id").alias("first_id"),
                  F.min_by("n", "doc_id").alias("first_n")))
    is_first = F.col("first_id").eqNullSafe(F.min("first_id").over(Window.partitionBy("digest")))
    first = F.when(is_first, F.coalesce("first_n", "n")).otherwise(0)
    outcomes = F.array(F.struct("failed", F.col("firsts").alias("n")),
                       F.struct(F.concat("failed", F.lit("E")).alias("failed"),
                                (F.col("n") - F.col("firsts")).alias("n")))
    return (texts.withColumn("firsts", first)
            .select("part", "good", "toxic", F.inline(outcomes)).where("n > 0")
            .groupBy("part", "failed")
            .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
                 F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic")))


def _folded(orders: Column) -> Column:
    """What a cell adds to each step of each order: an array of one struct per order and step."""

    def step(so_far: Column, name: Column) -> Column:
        fails, gone = F.col("failed").contains(name), so_far["gone"]

        def count(condition: Column, weight: str = "n") -> Column:
            return F.when(condition, F.col(weight)).otherwise(F.lit(0))

        counts = [count(~fails & ~gone), count(fails & ~gone), count(fails & gone),
                  count(F.col("failed") == name), count(fails & ~gone, "good"),
                  count(fails & ~gone, "toxic")]
        row = F.struct((F.size(so_far["steps"]) + 1).alias("step"), name.alias("filter"),
                       *[c.alias(k) for c, k in zip(counts, COUNTS, strict=True)])
        return F.struct((gone | fails).alias("gone"),
                        F.concat(so_far["steps"], F.array(row)).alias("steps"))

    fields = ", ".join(f"{name}: bigint" for name in COUNTS)
    start = F.struct(F.lit(False).alias("gone"),
                     F.array().cast(f"array<struct<step: int, filter: string, {fields}>>").alias("steps"))

    def one_order(order: Column) -> Column:
        steps = F.aggregate(order, start, step, lambda done: done["steps"])
        return F.transform(steps, lambda s: F.struct(F.concat_ws("", order).alias("filter_order"),
                                                     s.alias("at")))

    return F.flatten(F.transform(orders, one_order))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five quality filters remove from each language, in every order of applying them.

    A text fails A with under 100 words, B with under 80 % distinct words, C with over 10 %
    capitals A-Z, D with any of ``#$%&*|``, and E if a smaller ``doc_id`` has the same text.

    Takes ``doc_id``, ``text`` and ``lang`` of ``docs``, and ``doc_id``, ``quality`` and
    ``toxic`` of ``labels``; other columns are ignored. Returns a row per language, order and
    step: ``part`` (the language), ``filter_order``, ``step`` (from 1) and row counts:

    * ``kept`` after the step, and ``removed`` by it, with ``good_lost`` and ``toxic_lost`` of these;
    * ``redundant``: fails the step's filter, but an earlier step removed it;
    * ``unique_fails``: fails this filter alone;
    * ``shapley``: rows that the filter removes, summed over all orders.

    Null texts are empty texts; a null language is the part ``''``. Rows that repeat an id and
    a text count as often as they occur, and aren't copies of each other. Rows without an id
    never fail E and have no label. Of several labels for an id, one that says good or toxic
    counts. An empty table gives an empty result.
    """
    orders = F.lit([list(order) for order in permutations(FILTERS)])
    folded = (failure_cells(docs, labels).select("part", F.explode(_folded(orders)).alias("s"))
              .select("part", "s.filter_order", "s.at.*"))
    summed = folded.groupBy("part", "filter_order", "step", "filter").agg(
        *[F.sum(name).alias(name) for name in COUNTS])
    every_order = Window.partitionBy("part", "filter")
    return summed.select("part", "filter_order", "step", *COUNTS,
                         F.sum("removed").over(every_order).alias("shapley"))
