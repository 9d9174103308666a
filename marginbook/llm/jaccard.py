"""An exact self-join on the Jaccard similarity of word shingles, reported as connected components.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Prune documents that have too many unique shingles to reach the required overlap with any other.
3. Sort the rest by their rarest shared shingles and split them into shards of bounded size. Each shard
   runs a T-occurrence search over its documents; see ``occurrence_search``.
4. Two similar documents share one of the rarest posting lists of each (prefix filtering). If such a list
   still spans components, its documents outside the largest component probe the shards of its other
   documents, so no link is missed.

Pairs are never materialized: a search returns one edge per merged component, or one count per set.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from marginbook.functions.lineage import checkpoint
from marginbook.functions.sequences import with_running_total
from marginbook.functions.sizing import checkpoint_and_measure
from marginbook.llm.arrays import lengths_to_offsets
from marginbook.llm.components import EDGE_SCHEMA, connected_components
from marginbook.llm.groups import GROUP_COLUMN, apply_per_group
from marginbook.llm.occurrence_search import label_components, count_similar_sets
from marginbook.llm.shingles import count_unique_shingles, set_digests, shingle_sets
from marginbook.llm.texts import select_id_and_text, text_checksum

# Fraction of the hash range scanned for unique shingles, as a multiple of the largest unique fraction that can link.
UNIQUE_SHINGLE_MARGIN = 1.8
# Each shard also holds this fraction of the next, so a cluster spanning many shards is merged in the first pass.
SHARD_OVERLAP = 1 / 16


class ShardedSets(NamedTuple):
    """Candidate ``sets`` with their ``rarest`` posting lists, shard assignments (``homes``) and number of ``shards``."""

    sets: DataFrame
    rarest: DataFrame
    homes: DataFrame
    shards: int
    shard_shingles: int


def find_similarity_components(
    documents: DataFrame,
    shingle_size: int = 5,
    threshold_pct: int = 75,
    shard_shingles: int = 2**19,
    count_links: bool = False,
) -> DataFrame:
    """Cluster ``doc_id, text`` rows, returning ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected ID).

    Two documents are linked if their sets of ``shingle_size``-word shingles have a Jaccard similarity of at least
    ``threshold_pct`` percent. Shingles are compared by 64-bit hash. A shorter text is a single shingle, and a text
    that is null or has no words is never linked. Texts are not truncated. Rows with a null ID are dropped, and
    for duplicate IDs the row with the most shingles is kept. Empty input produces empty output.

    ``count_links`` adds ``n_links``, the exact number of other documents linked to each one. Exact duplicates add
    no cost, but counting has to find every link between distinct sets, which components alone do not require.
    """
    if not 0 < threshold_pct <= 100:
        raise ValueError("The similarity must be from 1 to 100 percent.")
    texts = select_id_and_text(documents).filter(col("doc_id").isNotNull())
    largest_version = F.max(struct("n_shingles", "digest", "version")).alias("chosen")
    digests_by_id = (
        set_digests(texts, shingle_size)
        .groupBy("doc_id")
        .agg(largest_version, (count("*") > 1).alias("repeated"))
    )
    doc_digests = checkpoint(digests_by_id.select("doc_id", "repeated", "chosen.*"))
    first_doc = F.min(struct("doc_id", "version", "n_shingles", "repeated")).alias(
        "first"
    )
    representatives = checkpoint(
        doc_digests.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(first_doc)
        .select("digest", "first.*")
    )

    sharded = _shard_sets(
        _build_candidate_sets(texts, representatives, shingle_size, threshold_pct),
        threshold_pct,
        shard_shingles,
    )
    components = _with_component(
        representatives.select("digest", "doc_id"),
        _link_similar_sets(sharded, threshold_pct),
    )
    columns = [
        "doc_id",
        "n_shingles",
        coalesce("component", "doc_id").alias("component_id"),
    ]
    if count_links:
        components = checkpoint(
            components.join(
                doc_digests.groupBy("digest").agg(count("*").alias("copies")), "digest"
            )
        )
        components = components.join(
            _count_linked_documents(
                sharded, components.select("doc_id", "copies"), threshold_pct
            ),
            "doc_id",
            "left",
        )
        columns.append(
            (zeroifnull(col("copies") - 1) + zeroifnull("partners")).alias("n_links")
        )
    return doc_digests.join(
        checkpoint(components.drop("doc_id")), "digest", "left"
    ).select(*columns)


def _build_candidate_sets(
    texts: DataFrame, representatives: DataFrame, shingle_size: int, threshold_pct: int
) -> DataFrame:
    """Build shingle sets for the representatives that could reach the threshold.

    Duplicate IDs are never pruned, because their unique-shingle counts are unreliable.
    """
    total_shingles, has_duplicate_ids = representatives.agg(
        F.sum("n_shingles"), bool_or("repeated")
    ).first()
    hash_fraction = min(1.0, UNIQUE_SHINGLE_MARGIN * (101 - threshold_pct) / 100)
    unique_counts = representatives.join(
        count_unique_shingles(texts, shingle_size, hash_fraction, total_shingles or 0),
        "doc_id",
        "left",
    )
    max_overlap = col("n_shingles") - coalesce("private", lit(0))
    candidates = checkpoint_and_measure(
        unique_counts.filter(
            _may_reach_threshold(max_overlap, threshold_pct) | col("repeated")
        ).select("doc_id", "version")
    )
    sets = shingle_sets(
        texts.select("*", text_checksum()).join(
            candidates.rows, ["doc_id", "version"], "semi"
        ),
        shingle_size,
    )
    return checkpoint(sets.dropDuplicates(["doc_id"]) if has_duplicate_ids else sets)


def _shard_sets(
    sets: DataFrame, threshold_pct: int, shard_shingles: int
) -> ShardedSets:
    rarest_lists = checkpoint(_find_rarest_posting_lists(sets, threshold_pct))
    home_shards = checkpoint(_assign_home_shards(rarest_lists, shard_shingles))
    return ShardedSets(
        sets,
        rarest_lists,
        home_shards,
        (home_shards.agg(F.max("shard")).first()[0] or 0) + 1,
        shard_shingles,
    )


def _link_similar_sets(sharded: ShardedSets, threshold_pct: int) -> DataFrame:
    """Return a ``node, parent`` edge for every set connected to a smaller ID."""
    sets, rarest_lists, home_shards, num_shards, shard_shingles = sharded
    group_id = explode(
        sequence(col("shard") - col("overlaps").cast("long"), "shard")
    ).alias(GROUP_COLUMN)
    local_groups = home_shards.select(
        "doc_id", col("doc_id").alias("component"), group_id
    )
    components = connected_components(
        _find_component_links(local_groups, sets, num_shards, threshold_pct)
    )

    assignments = _with_component(home_shards.drop("overlaps"), components)
    postings = _find_unresolved_postings(
        rarest_lists.select("doc_id", "list").join(assignments, "doc_id")
    )
    probes = checkpoint(_plan_cross_shard_probes(postings))
    if probes.isEmpty():
        return components
    cross_shard_groups = _build_comparison_groups(
        probes, postings, num_shards, shard_shingles
    )
    return connected_components(
        components.unionByName(
            _find_component_links(
                cross_shard_groups, sets, num_shards * num_shards, threshold_pct
            )
        )
    )


def _count_linked_documents(
    sharded: ShardedSets, copy_counts: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return ``doc_id, partners``, where ``partners`` sums the ``copies`` of all other sets linked to a set.

    Each pair is compared once: locally if both are in the same shard, otherwise by probing the lower-numbered shard.
    """
    sets, rarest_lists, home_shards, num_shards, shard_shingles = sharded
    assignments = home_shards.select(
        "doc_id", "n_shingles", "shard", col("shard").alias("component")
    )
    postings = _find_unresolved_postings(
        rarest_lists.select("doc_id", "list").join(assignments, "doc_id")
    )
    target_shards = checkpoint(
        postings.select("list", col("shard").alias("host")).distinct()
    )
    candidate_probes = postings.join(target_shards, "list").filter("host < shard")
    probes = checkpoint(
        candidate_probes.select(
            "doc_id", "component", "n_shingles", col("host").alias("shard")
        ).distinct()
    )
    cross_shard_groups = _build_comparison_groups(
        probes, postings, num_shards, shard_shingles
    ).withColumn(GROUP_COLUMN, col(GROUP_COLUMN) + num_shards)
    members = assignments.select(
        "doc_id", "component", col("shard").alias(GROUP_COLUMN)
    ).unionByName(cross_shard_groups)

    def count_group_links(
        group: pa.Table, shingles: np.ndarray, offsets: np.ndarray
    ) -> dict:
        probe_round, target_shard = divmod(group[GROUP_COLUMN][0].as_py(), num_shards)
        probe_idx = (
            np.flatnonzero(group["component"].to_numpy() != target_shard)
            if probe_round
            else None
        )
        link_counts = count_similar_sets(
            shingles, offsets, group["copies"].to_numpy(), threshold_pct, probe_idx
        )
        return {
            "doc_id": group["doc_id"].filter(link_counts > 0),
            "partners": link_counts[link_counts > 0],
        }

    partial_counts = _apply_to_set_groups(
        members.join(copy_counts, "doc_id"),
        sets,
        num_shards * num_shards,
        count_group_links,
        "doc_id long, partners long",
    )
    return partial_counts.groupBy("doc_id").agg(F.sum("partners").alias("partners"))


def _find_rarest_posting_lists(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """For each set, return the posting lists that could be the rarest one it shares with a similar set.

    A list is identified by a signature of its documents, so shingles that occur in the same documents share one.
    Lists are never collected here: signatures are aggregates, and Spark splits the skewed join on a frequent shingle.
    """
    postings = sets.select("doc_id", explode("shingles").alias("shingle"))
    signature_aggs = (
        count("*").alias("holders"),
        F.min("doc_id").alias("first"),
        bit_xor("doc_id").alias("mix"),
    )
    signatures = checkpoint(
        postings.groupBy("shingle").agg(*signature_aggs).filter("holders > 1")
    )
    shingle_counts = (
        postings.join(signatures, "shingle")
        .groupBy("doc_id", "holders", "first", "mix")
        .count()
    )
    counts_with_size = shingle_counts.join(
        sets.select("doc_id", size("shingles").cast("long").alias("n_shingles")),
        "doc_id",
    )
    by_frequency_desc = Window.partitionBy("doc_id").orderBy(
        desc("holders"), "first", "mix"
    )
    overlap_bounds = counts_with_size.withColumn(
        "at_most", F.sum("count").over(by_frequency_desc)
    )
    rarest_lists = overlap_bounds.filter(
        _may_reach_threshold(col("at_most"), threshold_pct)
    )
    return rarest_lists.select(
        "doc_id",
        "n_shingles",
        "first",
        xxhash64("holders", "first", "mix").alias("list"),
    )


def _assign_home_shards(rarest_lists: DataFrame, shard_shingles: int) -> DataFrame:
    """Shard sets by the smallest ID in their rarest posting lists. Near duplicates usually share it, so are co-located."""
    sort_keys = rarest_lists.groupBy("doc_id", "n_shingles").agg(
        F.min("first").alias("leader")
    )
    running_totals = with_running_total(
        sort_keys, [], [xxhash64("leader"), "doc_id"], "n_shingles", "so_far"
    )
    shard_position = (col("so_far") - col("n_shingles")) / shard_shingles
    in_overlap = (shard_position >= 1) & (shard_position % 1 < SHARD_OVERLAP)
    return running_totals.select(
        "doc_id",
        "n_shingles",
        floor(shard_position).alias("shard"),
        in_overlap.alias("overlaps"),
    )


def _find_unresolved_postings(postings: DataFrame) -> DataFrame:
    """Return the postings of lists that span multiple components and shards, with each list's ``largest`` component."""
    postings = checkpoint(postings)
    shard_range = (F.min("shard").alias("lowest"), F.max("shard").alias("highest"))
    component_stats = postings.groupBy("list", "component").agg(
        count("*").alias("size"), *shard_range
    )
    list_stats = component_stats.groupBy("list").agg(
        F.max(struct("size", "component"))["component"].alias("largest"),
        ((count("*") > 1) & (F.min("lowest") < F.max("highest"))).alias("open"),
    )
    return checkpoint(
        postings.join(
            checkpoint_and_measure(list_stats.filter("open").drop("open")).rows, "list"
        )
    )


def _plan_cross_shard_probes(postings: DataFrame) -> DataFrame:
    """Pair each set with the other shards that may contain a similar set from a different component."""
    target_shards = postings.groupBy("list", col("shard").alias("host")).agg(
        when(F.min("component") == F.max("component"), F.min("component")).alias("only")
    )
    candidate_probes = postings.filter("component != largest").join(
        checkpoint(target_shards), "list"
    )
    probes = candidate_probes.filter("host != shard AND NOT component <=> only")
    return probes.select(
        "doc_id", "component", "n_shingles", col("host").alias("shard")
    ).distinct()


def _build_comparison_groups(
    probes: DataFrame, postings: DataFrame, num_shards: int, shard_shingles: int
) -> DataFrame:
    """Group each shard's local sets with its probes. Probes are salted to bound group size; local sets are replicated."""
    salt_counts = checkpoint_and_measure(
        probes.groupBy("shard").agg(
            ceil(F.sum("n_shingles") / shard_shingles).alias("turns")
        )
    ).rows
    salted_probes = probes.join(salt_counts, "shard").withColumn(
        "turn", pmod(xxhash64("doc_id"), "turns")
    )
    local_docs = (
        postings.select("doc_id", "component", "n_shingles", "shard")
        .distinct()
        .join(salt_counts, "shard")
    )
    replicated_docs = local_docs.withColumn(
        "turn", explode(sequence(lit(0), col("turns") - 1))
    )
    group_id = col("turn") * num_shards + col("shard")
    return salted_probes.unionByName(replicated_docs).select(
        "doc_id", "component", group_id.alias(GROUP_COLUMN)
    )


def _find_component_links(
    members: DataFrame, sets: DataFrame, num_groups: int, threshold_pct: int
) -> DataFrame:
    """Find edges between existing components within each group of ``doc_id, component, GROUP_COLUMN`` rows."""

    def find_edges(group: pa.Table, shingles: np.ndarray, offsets: np.ndarray) -> dict:
        old_labels = group["component"].to_numpy()
        new_labels = label_components(shingles, offsets, old_labels, threshold_pct)
        changed_idx = np.flatnonzero(new_labels != old_labels)
        nodes, first_idx = np.unique(old_labels[changed_idx], return_index=True)
        return {"node": nodes, "parent": new_labels[changed_idx[first_idx]]}

    return _apply_to_set_groups(members, sets, num_groups, find_edges, EDGE_SCHEMA)


def _apply_to_set_groups(
    members: DataFrame,
    sets: DataFrame,
    num_groups: int,
    func: Callable[..., dict],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each group's rows, their flattened shingles, and the offsets of each row's shingles."""

    def process_group(group: pa.Table) -> dict:
        offsets = lengths_to_offsets(pc.list_value_length(group["shingles"]).to_numpy())
        return func(group, pc.list_flatten(group["shingles"]).to_numpy(), offsets)

    return apply_per_group(
        sets.join(checkpoint_and_measure(members).rows, "doc_id"),
        num_groups,
        process_group,
        schema,
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined_df = df.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return joined_df.withColumn("component", coalesce("parent", "doc_id")).drop(
        "parent"
    )


def _may_reach_threshold(overlap: Column, threshold_pct: int) -> Column:
    """Check whether ``overlap`` could meet the threshold, given that the union has at least ``n_shingles`` elements."""
    return 100 * overlap >= threshold_pct * col("n_shingles")
