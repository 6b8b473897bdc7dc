"""Customer history and identity: type-2 history of delivered attributes and clusters of
customer ids that belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import unicode_trim
from strata.operators.ordered import previous_in_key, running_count
from strata.operators.sinks import cut_lineage

TRACKED = ("firstName", "lastName", "phone", "email", "gender", "address", "is_active")
HISTORY_COLUMNS = ("customerId", *TRACKED, "source_file", "valid_from", "valid_to", "is_current")
DAY_SECONDS = 86_400
MIN_PHONE_DIGITS = 7


def customer_history(customers: DataFrame) -> DataFrame:
    """The versions of each customer as validity intervals (slowly changing, type 2)."""
    return customer_versions(customers).select(*HISTORY_COLUMNS)


def customer_versions(customers: DataFrame) -> DataFrame:
    """One row per version of each customer's tracked attributes, with its number.

    Rows are ordered per customer by (file time, file name); a version starts at a
    row whose attributes differ from the previous row's (NULL equals NULL). The
    previous row and the version number come from the bucketed ordered operators, so
    a customer with very many deliveries does not land in one window partition.
    """
    order = ["file_time", "source_file", *TRACKED]
    rows = (customers.where(F.col("customerId").isNotNull())
            .select("customerId", *TRACKED, "source_file", "file_time").distinct()
            .withColumn("__day", F.floor(F.unix_seconds(F.col("file_time").cast("timestamp"))
                                         / F.lit(DAY_SECONDS))))
    with_prev = previous_in_key(rows, ["customerId"], "__day", order, TRACKED, "__prev")
    attrs = F.struct(*[F.col(c) for c in TRACKED])
    flagged = with_prev.withColumn(
        "__new", (F.col("__prev").isNull() | ~attrs.eqNullSafe(F.col("__prev"))).cast("int"))
    numbered = running_count(flagged, ["customerId"], "__day", order, "__new", "__version")
    first = F.min(F.struct(*[F.col(c) for c in order], F.col("file_time").alias("__t")))
    versions = (numbered.groupBy("customerId", "__version").agg(first.alias("__first"))
                .select("customerId", "__version",
                        *[F.col(f"__first.{c}").alias(c) for c in TRACKED],
                        F.col("__first.source_file").alias("source_file"),
                        F.col("__first.__t").cast("timestamp").alias("valid_from")))
    following = versions.select("customerId", (F.col("__version") - 1).alias("__version"),
                                F.col("valid_from").alias("valid_to"))
    return (versions.join(following, ["customerId", "__version"], "left")
            .withColumn("is_current", F.col("valid_to").isNull())
            .select(*HISTORY_COLUMNS, F.col("__version").alias("version")))


def attribute_changes(versions: DataFrame) -> DataFrame:
    """Per customer and tracked attribute: how many times the value changed between
    consecutive versions (NULL to a value and back count as changes)."""
    following = versions.select(
        "customerId", (F.col("version") - 1).alias("version"),
        *[F.col(c).alias(f"__next_{c}") for c in TRACKED])
    pairs = versions.join(following, ["customerId", "version"])
    changes = F.explode(F.array(*[
        F.struct(F.lit(c).alias("attribute"),
                 (~F.col(c).eqNullSafe(F.col(f"__next_{c}"))).cast("int").alias("changed"))
        for c in TRACKED])).alias("change")
    return (pairs.select("customerId", changes)
            .groupBy("customerId", F.col("change.attribute").alias("attribute"))
            .agg(F.sum("change.changed").alias("changes"))
            .where(F.col("changes") > 0))


def contact_keys(customers: DataFrame) -> DataFrame:
    """(customerId, key) links: normalized e-mail addresses and phone digit strings."""
    email = F.lower(unicode_trim("email"))
    digits = F.regexp_replace("phone", r"[^0-9]", "")
    ids = customers.where(F.col("customerId").isNotNull())
    emails = ids.select("customerId", F.concat(F.lit("e:"), email).alias("key")).where(
        email.contains("@"))
    phones = ids.select("customerId", F.concat(F.lit("p:"), digits).alias("key")).where(
        F.length(digits) >= MIN_PHONE_DIGITS)
    return emails.unionByName(phones).distinct()


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Connected components of customer ids linked by a shared e-mail or phone.

    Minimum-label propagation over the id-key graph: each round gives every key the
    smallest label of its ids, every id the smallest label of its keys, and then the
    label of its label (pointer jumping, which shortens long chains geometrically).
    Labels are staged each round, so the lineage stays short and a lost executor only
    repeats one round. Stops when no label changes.
    """
    links = cut_lineage(contact_keys(customers))
    labels = cut_lineage(customers.where(F.col("customerId").isNotNull())
                         .select("customerId").distinct()
                         .withColumn("label", F.col("customerId")))
    while True:
        key_label = (links.join(labels, "customerId")
                     .groupBy("key").agg(F.min("label").alias("key_label")))
        reached = (links.join(key_label, "key")
                   .groupBy("customerId").agg(F.min("key_label").alias("reached")))
        hopped = (labels.join(reached, "customerId", "left")
                  .select("customerId",
                          F.least("label", F.coalesce("reached", "label")).alias("label")))
        jump = hopped.select(F.col("customerId").alias("label"), F.col("label").alias("jump"))
        updated = cut_lineage(
            hopped.join(jump, "label", "left")
            .select("customerId", F.least("label", F.coalesce("jump", "label")).alias("label")))
        changed = (updated.alias("n").join(labels.alias("o"), "customerId")
                   .where(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = updated
        if changed == 0:
            sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
            return (labels.join(sizes, "label")
                    .select("customerId", F.col("label").alias("cluster_id"), "cluster_size"))


def golden_records(customers: DataFrame, clusters: DataFrame) -> DataFrame:
    """One master record per person, with the newest usable value of each attribute.

    ``clusters`` maps every customer id to its person (see ``identity_clusters``). A value is
    usable unless it is NULL, white space or "n/a". Of different values in equally new rows
    the smallest counts. Both steps combine rows before they are shuffled.
    """
    def usable(name: str) -> Column:
        return F.when(~F.lower(unicode_trim(name)).isin("", "n/a"), F.col(name))

    delivered = customers.join(clusters, "customerId").groupBy(
        F.col("cluster_id").alias("person_id"), "cluster_size", "file_time", "source_file").agg(
        *[F.min(usable(c)).alias(c) for c in TRACKED])
    newest = [F.max(F.when(F.col(c).isNotNull(), F.struct("file_time", "source_file", c)))[c].alias(c)
              for c in TRACKED]
    return (delivered.groupBy("person_id", F.col("cluster_size").alias("customer_ids"))
            .agg(F.max("file_time").cast("timestamp").alias("last_seen"), *newest))
