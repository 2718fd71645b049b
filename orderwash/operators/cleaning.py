"""Entity-resolution and repair operators of the order cleaning.

Each operator computes a small mapping table (value -> replacement) with
aggregations and similarity joins, and applies it with one left join, so a
replacement is a single pass over the data and never chains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwash.functions.similarity import token_sort
from orderwash.operators.clustering import claimed
from orderwash.operators.fuzzy import best_match, similar_pairs, similar_texts
from orderwash.session import cut_lineage
from orderwash.operators.relational import (
    assign_ids,
    conflicting_groups,
    group_mode,
    group_most_common,
    longest_per_group,
    order_struct,
    singleton_values,
    value_counts,
)


def master_codes(master: DataFrame, code: str = "PCODE", order: str = "ID") -> DataFrame:
    """Distinct upper-cased master codes with the lowest master id holding each."""
    return (
        master.filter(F.col(code).isNotNull())
        .groupBy(F.upper(code).alias("mcode"))
        .agg(F.min(order).alias("mid"))
    )


def snap_codes(codes: DataFrame, master: DataFrame, cutoff: float = 60.0,
               below_cutoff: bool = False) -> DataFrame:
    """Best master code of every distinct code absent from the master.

    ``codes`` has a ``code`` column.  Returns ``code, score, best, snapped``:
    ``best`` is the highest-scoring upper-cased master code (lowest master id
    on ties), ``snapped`` is ``best`` when ``score >= cutoff`` and the code
    itself otherwise.  Without ``below_cutoff`` codes with no match at the
    cutoff get null score and best.
    """
    choices = master_codes(master)
    orphans = (
        codes.filter(F.col("code").isNotNull()).select("code").distinct()
        .join(choices, F.col("code") == F.col("mcode"), "left_anti")
    )
    best = best_match(
        orphans.select(F.col("code").alias("v"), F.col("code").alias("vt")), "v", "vt",
        choices.select(F.col("mcode").alias("c"), F.col("mcode").alias("ct"), "mid"), "c", "ct",
        tie=["mid"], cutoff=cutoff, below_cutoff=below_cutoff,
    )
    return best.select(
        F.col("v").alias("code"), "score", "best",
        F.when(F.col("score") >= cutoff, F.col("best")).otherwise(F.col("v")).alias("snapped"),
    )


def apply_mapping(df: DataFrame, col: str, mapping: DataFrame, key: str, value: str) -> DataFrame:
    """Replace ``col`` by ``mapping.value`` where ``mapping.key`` equals it.

    The mapping is written first: both sides then meet straight after a scan or
    shuffle, where Spark can broadcast a small mapping and split hot keys.
    """
    m = cut_lineage(mapping.select(F.col(key).alias("_mk"), F.col(value).alias("_mv")))
    return (
        df.join(m, F.col(col) == F.col("_mk"), "left")
        .withColumn(col, F.coalesce(F.col("_mv"), F.col(col)))
        .drop("_mk", "_mv")
    )


def snap_labels(labels: DataFrame, col: str, min_count: int, cutoff: float = 60.0,
                below_cutoff: bool = True) -> DataFrame:
    """Map each rare label to its most similar frequent label (token-sort).

    A label is frequent when more than ``min_count`` rows hold it.  Returns
    one row per rare label: ``label, n, score, best, snapped``; ties go to the
    label with more rows, then the smaller label.  With no frequent labels,
    score and best are null and nothing changes.
    """
    counts = value_counts(labels, col).withColumnRenamed(col, "label")
    frequent = counts.filter(F.col("n") > min_count)
    rare = counts.filter(F.col("n") <= min_count)
    best = best_match(
        rare.select(F.col("label").alias("v"), token_sort(F.col("label")).alias("vt")), "v", "vt",
        frequent.select(F.col("label").alias("c"), token_sort(F.col("label")).alias("ct"),
                        (-F.col("n")).alias("_negn"), F.col("label").alias("_lbl")), "c", "ct",
        tie=["_negn", "_lbl"], cutoff=cutoff, below_cutoff=below_cutoff,
    )
    return rare.join(best.withColumnRenamed("v", "label"), "label", "left").select(
        "label", "n", "score", "best",
        F.when(F.col("score") >= cutoff, F.col("best")).otherwise(F.col("label")).alias("snapped"),
    )


def match_label_case(labels: DataFrame, col: str, min_count: int, cutoff: float = 60.0) -> DataFrame:
    """Case-keeping label repair: all-caps labels first look for a frequent label equal ignoring case.

    Returns ``label, n, rule, snapped`` for every rare label, ``rule`` being
    'case', 'similar' or 'none'.
    """
    from orderwash.functions.text import is_upper

    counts = value_counts(labels, col).withColumnRenamed(col, "label")
    frequent = counts.filter(F.col("n") > min_count)
    rare = counts.filter(F.col("n") <= min_count)
    by_case = (
        rare.filter(is_upper(F.col("label"))).select("label")
        .join(frequent.select(F.lower("label").alias("_low"), F.col("label").alias("_f"), F.col("n").alias("_fn")),
              F.lower(F.col("label")) == F.col("_low"))
        .groupBy("label").agg(F.min_by("_f", F.struct(-F.col("_fn"), F.col("_f"))).alias("_case"))
    )
    similar = snap_labels(labels, col, min_count, cutoff, below_cutoff=False).select(
        "label", F.when(F.col("score") >= cutoff, F.col("best")).alias("_sim")
    )
    return (
        rare.join(by_case, "label", "left").join(similar, "label", "left")
        .select(
            "label", "n",
            F.when(F.col("_case").isNotNull(), F.lit("case"))
            .when(F.col("_sim").isNotNull(), F.lit("similar")).otherwise(F.lit("none")).alias("rule"),
            F.coalesce("_case", "_sim", "label").alias("snapped"),
        )
    )


def impute_by_group(df: DataFrame, col: str, key: str, strategy: str = "mode",
                    order_by: Sequence[str | Column] = ()) -> DataFrame:
    """Fill null ``col`` from rows with the same ``key``.

    ``mode``: the most frequent value of the key (smallest on ties);
    ``first``: the value of the key's first row by ``order_by`` that has one.
    Rows without a donor keep their null.
    """
    if strategy == "mode":
        donors = group_mode(df, key, col, out="_fill")
    elif strategy == "first":
        donors = (
            df.filter(F.col(key).isNotNull() & F.col(col).isNotNull())
            .groupBy(key).agg(F.min_by(F.col(col), order_struct(order_by)).alias("_fill"))
        )
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    return (
        df.join(cut_lineage(donors.withColumnRenamed(key, "_dk")), F.col(key) == F.col("_dk"), "left")
        .withColumn(col, F.coalesce(F.col(col), F.col("_fill")))
        .drop("_dk", "_fill")
    )


def singleton_repairs(df: DataFrame, col: str, group: str, order_by: Sequence[str | Column],
                      fallback: str = "keep") -> DataFrame:
    """``df`` with ``_before`` and repaired ``col`` for singleton values.

    A non-null value held by exactly one row becomes its group's most common
    non-singleton value (first seen on ties).  Without a donor it is kept
    (``fallback='keep'``) or set to null (``fallback='null'``).
    Adds ``_singleton`` marking the rows that held a singleton.
    """
    # written first, like the donors below, so that Spark can split hot keys of the joins
    singles = cut_lineage(singleton_values(df, col).select(F.col(col).alias("_sv"), F.lit(True).alias("_singleton")))
    marked = df.join(singles, F.col(col) == F.col("_sv"), "left").drop("_sv")
    marked = marked.withColumn("_singleton", F.coalesce("_singleton", F.lit(False)))
    donors = group_most_common(marked.filter(~F.col("_singleton")), group, col, order_by, out="_donor")
    joined = marked.join(cut_lineage(donors.withColumnRenamed(group, "_dg")), F.col(group) == F.col("_dg"), "left").drop("_dg")
    other = F.col(col) if fallback == "keep" else F.lit(None).cast(df.schema[col].dataType)
    repaired = F.when(F.col("_singleton"), F.coalesce(F.col("_donor"), other)).otherwise(F.col(col))
    return joined.withColumn("_before", F.col(col)).withColumn(col, repaired).drop("_donor")


def repair_singletons(df: DataFrame, col: str, group: str, order_by: Sequence[str | Column],
                      fallback: str = "keep") -> DataFrame:
    """Singleton repair applied in place (see :func:`singleton_repairs`)."""
    return singleton_repairs(df, col, group, order_by, fallback).drop("_before", "_singleton")


# ----------------------------------------------------------------------------
# Customer names


def distinct_names(records: DataFrame, col: str, order_by: Sequence[str | Column]) -> DataFrame:
    """Distinct non-null names with their first appearance."""
    return records.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("name")).agg(
        F.min(order_struct(order_by)).alias("first")
    )


def name_pairs(names: DataFrame, cutoff: float = 85.0) -> DataFrame:
    """Unordered pairs of distinct names with token-sort similarity >= cutoff."""
    ts = names.select(F.col("name").alias("lid"), token_sort(F.col("name")).alias("ls"))
    other = ts.select(F.col("lid").alias("rid"), F.col("ls").alias("rs"))
    pairs = similar_pairs(ts, other, cutoff, ordered_self_join=True)
    return pairs.filter(F.col("lid") < F.col("rid")).select(
        F.col("lid").alias("name_a"), F.col("rid").alias("name_b"), "score"
    )


def cluster_names(records: DataFrame, col: str, order_by: Sequence[str | Column],
                  cutoff: float = 85.0) -> DataFrame:
    """Greedy leader clustering: ``name, leader`` for every distinct name.

    Names are walked longest first, ties by first appearance; a name not yet
    claimed leads and claims every unclaimed name at similarity >= cutoff.

    Names of the same sorted words resemble the same names, so they all get the
    leader of the first of them.  Similar names can be far more than names; they
    are kept as pairs of places in the walk.
    """
    names = cut_lineage(distinct_names(records, col, order_by).withColumn("text", token_sort(F.col("name"))))
    walk = names.groupBy("text").agg(F.min(F.struct(-F.length("name"), F.col("first"), F.col("name"))).alias("_first"))
    walk = cut_lineage(assign_ids(walk, ["_first"], name="place").select("place", "text", F.col("_first.name").alias("name")))
    pairs = similar_texts(walk, cutoff, label="place")
    claims = claimed(pairs.select(F.col("b").alias("later"), F.col("a").alias("earlier"), F.col("a").alias("order")))
    leaders = claims.join(walk.select(F.col("place").alias("leader"), F.col("name").alias("_leader")), "leader")
    found = walk.join(leaders.select(F.col("later").alias("place"), "_leader"), "place", "left").select(
        "text", F.coalesce("_leader", "name").alias("leader"))
    return names.join(found, "text").select("name", "leader")


def invoice_winners(records: DataFrame, col: str, group: str, order_by: Sequence[str | Column]) -> DataFrame:
    """Per non-null group: its longest name (first appearance on ties) and its length."""
    rows = records.filter(F.col(group).isNotNull())
    best = longest_per_group(rows, group, col, order_by, out="name")
    return best.select(group, "name", F.length("name").cast("int").alias("length"))


def invoice_conflicts(records: DataFrame, col: str, group: str) -> DataFrame:
    """Groups holding at least two distinct names: the sorted names and their count."""
    return conflicting_groups(records, group, col).select(
        group, F.col("values").alias("names"), F.col("n_values").alias("n_names")
    )


def invoice_renames(records: DataFrame, col: str, group: str, order_by: Sequence[str | Column]) -> DataFrame:
    """``name, winner, <group>``: each name losing a conflict maps to the winner of its highest group."""
    conflicts = invoice_conflicts(records, col, group).select(group)
    winners = invoice_winners(records, col, group, order_by).select(group, F.col("name").alias("winner"))
    losers = (
        records.filter(F.col(group).isNotNull() & F.col(col).isNotNull())
        .select(group, F.col(col).alias("name")).distinct()
        .join(conflicts, group)
        .join(winners, group)
        .filter(F.col("name") != F.col("winner"))
    )
    return losers.groupBy("name").agg(
        F.max_by("winner", F.col(group)).alias("winner"), F.max(group).alias(group)
    )


def unify_names(records: DataFrame, col: str, group: str, order_by: Sequence[str | Column],
                cutoff: float = 85.0) -> DataFrame:
    """Replace names by their cluster leader, then by the invoice rename, each once.

    Adds ``_leader``; ``col`` holds the final name.
    """
    leaders = cluster_names(records, col, order_by, cutoff)
    with_leader = cut_lineage(
        apply_mapping(records.withColumn("_leader", F.col(col)), "_leader", leaders, "name", "leader")
    )
    renames = invoice_renames(with_leader, "_leader", group, order_by)
    out = apply_mapping(with_leader.withColumn(col, F.col("_leader")), col, renames, "name", "winner")
    return out
