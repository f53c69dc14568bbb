"""Recurring problems: keyword clusters, masked prompt digests, parsed model replies.

Groups can be very large (one cluster may hold a third of all tickets), so
nothing here collects a whole group: counts and means are partial
aggregates, and "first N members" uses a row_number limit that Spark applies
per partition before the shuffle, so a group never brings more than N rows
per partition into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicelens.functions import columns as C
from servicelens.functions.masking import as_text, mask_sensitive
from servicelens.operators.numbering import with_global_row_number

# Fixed recurring-problem rules: cluster name and lower-case substrings of the short description.
CLUSTER_RULES = (
    ("performance_issues", ("performance",)),
    ("network_connectivity", ("network", "connection", "connectivity")),
)
RCA_MARKER = "Recommendations:"
RCA_HEADING = "Root Cause Analysis:"
FALLBACK_RECOMMENDATIONS = "Review monitoring for the affected services and schedule a problem review."


def cluster_members(t: DataFrame, rules=CLUSTER_RULES) -> DataFrame:
    """One row per (cluster, member ticket); a ticket can be in several clusters."""
    sd = F.lower(F.col("short_description"))
    tags = F.array(*[F.when(C.contains_any(sd, needles), F.lit(name)) for name, needles in rules])
    return t.select("*", F.explode(F.filter(tags, lambda x: x.isNotNull())).alias("cluster"))


def _cluster_spine(spark, rules=CLUSTER_RULES) -> DataFrame:
    return spark.createDataFrame([(name,) for name, _ in rules], "cluster string")


def first_members(members: DataFrame, group: str, n: int, order: str = "number") -> DataFrame:
    w = Window.partitionBy(group).orderBy(F.col(order).asc())
    return members.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= n)


def keyword_clusters(t: DataFrame, examples: int = 5) -> DataFrame:
    m = cluster_members(t).select("cluster", "number", "short_description", C.resolution_hours().alias("hours"))
    stats = m.groupBy("cluster").agg(F.count(F.lit(1)).alias("occurrences"), F.avg("hours").alias("avg_mttr"))
    ex = (
        first_members(m, "cluster", examples)
        .groupBy("cluster")
        .agg(F.sort_array(F.collect_list(F.struct("number", "short_description"))).alias("examples"))
    )
    empty = F.array().cast("array<struct<number:string,short_description:string>>")
    return (
        _cluster_spine(t.sparkSession)
        .join(stats, "cluster", "left")
        .join(ex, "cluster", "left")
        .select(
            "cluster",
            F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences"),
            "avg_mttr",
            F.coalesce("examples", empty).alias("examples"),
        )
    )


def _na(c: Column) -> Column:
    return F.coalesce(c, F.lit("N/A"))


_SHOWN = ("short_description", "category", "assignment_group", "priority")


def _with_lines(members: DataFrame) -> DataFrame:
    """Add `line`, a member's masked text in a prompt."""
    titles = zip(("Description: ", " | Category: ", " | Group: ", " | Priority: "), _SHOWN)
    return members.withColumn("line", F.concat(*[x for title, c in titles for x in (F.lit(title), _na(mask_sensitive(c)))]))


def _prompt() -> list[Column]:
    """The number of a prompt's tickets, and their lines in number order."""
    lines = F.sort_array(F.collect_list(F.struct("number", "line")))
    return [F.count(F.lit(1)).cast("int").alias("tickets"), F.array_join(F.transform(lines, lambda x: x["line"]), "\n").alias("prompt")]


def recurring_digest(t: DataFrame, max_tickets: int = 50) -> DataFrame:
    """One masked prompt per cluster from its first `max_tickets` members by number."""
    firsts = first_members(cluster_members(t).select("cluster", "number", *_SHOWN), "cluster", max_tickets)
    return _with_lines(firsts).groupBy("cluster").agg(*_prompt()).withColumnRenamed("tickets", "tickets_in_prompt")


def recurring_batches(t: DataFrame, batch_size: int = 50) -> DataFrame:
    """All members of each cluster by number, in batches of `batch_size` with a masked prompt each."""
    numbered = with_global_row_number(
        cluster_members(t).select("cluster", "number", *_SHOWN), [F.col("cluster").asc(), F.col("number").asc()], "_row"
    )
    starts = numbered.groupBy("cluster").agg(F.min("_row").alias("_start"))
    batch = (F.floor((F.col("_row") - F.col("_start")) / batch_size) + 1).cast("int")
    return _with_lines(numbered.join(starts, "cluster")).groupBy("cluster", batch.alias("batch_no")).agg(*_prompt())


def reopen_digest(t: DataFrame, max_tickets: int = 20) -> DataFrame:
    """One masked, truncated prompt per domain from its first `max_tickets` reopened tickets."""
    types = dict(t.dtypes)

    def masked(c: str) -> Column:
        return mask_sensitive(as_text(c, types[c]))

    r = t.where(F.col("last_reopened_at").isNotNull() & F.col("domain").isNotNull())
    line = F.concat(
        F.lit("Incident: "), _na(F.substring(masked("short_description"), 1, 150)),
        F.lit(" | Created: "), _na(masked("created")),
        F.lit(" | Channel: "), _na(masked("channel")),
        F.lit(" | CI: "), _na(masked("configuration_item")),
        F.lit(" | Reopened: "), _na(masked("last_reopened_at")),
        F.lit(" | Notes: "), _na(F.substring(masked("work_notes"), 1, 100)),
    )
    shown = r.select("domain", "number", "short_description", "created", "channel", "configuration_item", "last_reopened_at", "work_notes")
    firsts = first_members(shown, "domain", max_tickets).select("domain", "number", line.alias("line"))
    return firsts.groupBy("domain").agg(
        F.count(F.lit(1)).cast("int").alias("tickets_in_prompt"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("number", "line"))), lambda x: x["line"]), "\n").alias(
            "prompt"
        ),
    )


def rca_prompt(clusters: DataFrame) -> DataFrame:
    """One root-cause prompt per cluster from its name, size and example descriptions (masked)."""
    ex = F.array_join(F.transform("examples", lambda x: F.concat(F.lit("- "), _na(mask_sensitive(x["short_description"])))), "\n")
    return clusters.select(
        "cluster",
        F.concat(
            F.lit("Recurring incident cluster: "), F.col("cluster"),
            F.lit("\nOccurrences: "), F.col("occurrences").cast("string"),
            F.lit("\nExamples:\n"), ex,
            F.lit("\nGive a root cause analysis, then a line starting with 'Recommendations:' and the advice."),
        ).alias("prompt"),
    )


def split_rca(reply: Column) -> Column:
    """struct(rca, recommendations) from a reply split on the recommendations marker."""
    parts = F.split(reply, RCA_MARKER, -1)
    rca = C.strip(F.replace(parts[0], F.lit(RCA_HEADING), F.lit("")))
    rec = F.when(F.size(parts) > 1, C.strip(F.get(parts, 1)))
    return F.struct(rca.alias("rca"), rec.alias("recommendations"))


def cluster_rca(latest_rca_replies: DataFrame) -> DataFrame:
    s = split_rca(F.col("reply"))
    return latest_rca_replies.select(F.col("subject").alias("cluster"), s["rca"].alias("rca"), s["recommendations"].alias("recommendations"))


def recurring_incident_report(clusters: DataFrame, rca: DataFrame) -> DataFrame:
    return clusters.join(rca, "cluster", "left").select("cluster", "occurrences", "avg_mttr", "rca", "recommendations")


def reopen_counts(t: DataFrame) -> DataFrame:
    """Per non-null domain: the number of reopened tickets (domains without any are absent)."""
    return (
        t.where(F.col("last_reopened_at").isNotNull() & F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(F.count(F.lit(1)).alias("reopened"))
    )


def reopen_insights(t: DataFrame, latest_reopen_replies: DataFrame) -> DataFrame:
    """Per domain with reopened tickets: the count and the model's logged insight (null if none)."""
    counts = reopen_counts(t)
    ins = latest_reopen_replies.select(F.col("subject").alias("domain"), F.col("reply").alias("insight"))
    return counts.join(ins, "domain", "left").select("domain", "reopened", "insight")


# ---------------------------------------------------------------- change review


def change_batches(changes: DataFrame, batch_size: int = 50) -> DataFrame:
    """Current changes by change_id in consecutive batches, each a compact JSON array."""
    numbered = with_global_row_number(
        changes.select("change_id", "type", "risk", "status"), [F.col("change_id").asc()], "_row"
    )
    batched = numbered.withColumn("batch_no", (F.floor((F.col("_row") - 1) / batch_size) + 1).cast("int"))
    return batched.groupBy("batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("changes"),
        F.to_json(
            F.sort_array(F.collect_list(F.struct("change_id", "type", "risk", "status"))), {"ignoreNullFields": "false"}
        ).alias("payload"),
    )


def change_review_prompt(batches: DataFrame) -> DataFrame:
    return batches.select(
        "batch_no",
        F.concat(
            F.lit("Review these change requests for risk. For each, say whether the stated risk fits and why:\n"),
            F.col("payload"),
        ).alias("prompt"),
    )
