"""Near-duplicate detection using MinHash LSH, filtered with odd sketches and verified on full shingle sets.

1. Compute every text's LSH buckets and sketch in one scan. Exact duplicates collapse to one node.
2. Cluster nodes that share a bucket and have similar sketches into candidate groups, without shuffling any text.
3. Fetch the texts of candidates only, and link them by exact similarity.

Steps 2 and 3 both use :mod:`chequered.llm.group_links`, so oversized buckets and groups are split, not truncated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from chequered.functions.columns import as_column
from chequered.llm.batches import sanitize_text
from chequered.llm.columns import join_lookup
from chequered.llm.group_links import find_edges_for_unmatched, find_edges_within_groups
from chequered.llm.odd_sketches import SimilarityConfig
from chequered.operators.components import connected_components
from chequered.operators.skew import lookup_join
from chequered.workspace import materialize, materialize_columnar

TEXTS_PER_BLOCK = 256
# When sizing blocks, a text counts once per this many bytes, rounded up.
TEXT_BYTES = 4096


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    texts_per_block: int = TEXTS_PER_BLOCK,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near duplicates, returning each row's integer ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in a connected component of near duplicates, and the row with that id is
    kept. The similarity threshold is inclusive. Texts are compared in full; null texts and texts without words never
    match. Rows that share an id are one document, linked to the matches of any of its texts. Rows with a null id are
    excluded from matching: they have a null component and are kept. Other columns are ignored, and empty input gives
    an empty result.
    """
    texts = docs.select(
        as_column(key).cast("long").alias("id"), sanitize_text(text).alias("text")
    )
    texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    signatures = texts.withColumn("signature", config.signature("text")).select(
        "id", "digest", "signature.*"
    )
    signatures = materialize_columnar(signatures)
    valid_signatures = signatures.where(col("id").isNotNull() & (col("n_shingles") > 0))
    nodes = _deduplicate_texts(valid_signatures)

    canonical_ids = nodes.where(col("copies") > 1).select(
        "digest", col("id").alias("root")
    )
    exact_edges = lookup_join(
        valid_signatures.select("id", "digest"), canonical_ids, ["digest"], "inner"
    ).select("id", "root")
    members = _join_texts(
        _build_candidate_groups(nodes, config, texts_per_block), texts, texts_per_block
    )
    edges = exact_edges.union(
        find_edges_within_groups(members, config.confirmed_partners)
    )

    components = connected_components(edges).select(
        col("node").alias("id"), "component"
    )
    grouped = lookup_join(signatures.select("id", "n_shingles"), components, ["id"])
    component_id = coalesce("component", "id")
    is_canonical = component_id.eqNullSafe(col("id"))
    return grouped.select(
        col("id").alias(key),
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one document per group from :func:`find_near_duplicate_groups`, preserving all columns."""
    duplicates = find_near_duplicate_groups(docs, config, key=key, text=text).where(
        ~col("kept")
    )
    joined, canonical_id_col = join_lookup(
        docs,
        as_column(key).cast("long"),
        duplicates.select(as_column(key), "component_id").distinct(),
    )
    return joined.where(col(canonical_id_col).isNull()).drop(canonical_id_col)


def _deduplicate_texts(signatures: DataFrame) -> DataFrame:
    """Assign each distinct text a ``node`` id, with its smallest ``id``, number of ``copies`` and signature."""
    signature_aggs = (first(name).alias(name) for name in ("buckets", "sketch"))
    deduplicated = signatures.groupBy("digest").agg(
        F.min("id").alias("id"), count("*").alias("copies"), *signature_aggs
    )
    return materialize_columnar(
        deduplicated.withColumn("node", monotonically_increasing_id())
    )


def _find_candidate_buckets(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return members of multi-node buckets, marked ``settled`` if their sketch is close to the smallest node's."""
    sketches = nodes.select("node", "sketch")
    memberships = nodes.select("node", explode("buckets").alias("group"))
    buckets = memberships.groupBy("group").agg(
        F.min("node").alias("hub"), count("*").alias("size")
    )
    hubs = buckets.where(col("size") > 1).join(
        sketches.toDF("hub", "hub_sketch"), "hub"
    )
    members = lookup_join(memberships, hubs, ["group"], "inner").join(sketches, "node")
    matches_hub = config.sketches_agree("sketch", "hub_sketch")
    return materialize_columnar(
        members.select(
            "group", "node", "hub", "size", "sketch", matches_hub.alias("settled")
        )
    )


def _build_candidate_groups(
    nodes: DataFrame, config: SimilarityConfig, texts_per_block: int
) -> DataFrame:
    """Group likely near duplicates into connected components whose hub is the node with the most bucket collisions."""
    bucket_members = _find_candidate_buckets(nodes, config)
    large_buckets = bucket_members.where(col("size") > 2).withColumns(
        {"load": lit(1 / texts_per_block), "lot": _node_hash()}
    )
    fallback_edges = find_edges_for_unmatched(
        large_buckets.withColumnRenamed("node", "id").drop("size"),
        config.likely_partners,
    )
    hub_edges = bucket_members.where(
        col("settled") & (col("node") != col("hub"))
    ).select("node", "hub")
    components = connected_components(hub_edges.union(fallback_edges).distinct())
    groups = components.select("node", col("component").alias("group"))

    centrality = bucket_members.groupBy("node").agg(F.sum("size").alias("centrality"))
    members = materialize(
        groups.join(centrality, "node").join(nodes.drop("buckets"), "node")
    )
    hubs = members.groupBy("group").agg(
        F.max(struct("centrality", "node", "id")).alias("centre")
    )
    member_columns = {
        "hub": col("centre.id"),
        "settled": col("node") == col("centre.node"),
        "lot": _node_hash(),
    }
    return (
        lookup_join(members, hubs, ["group"])
        .withColumns(member_columns)
        .drop("node", "centrality", "centre")
    )


def _join_texts(
    members: DataFrame, texts: DataFrame, texts_per_block: int
) -> DataFrame:
    """Add ``text`` and ``load`` to each member, returning one row per member.

    The join can only produce duplicate rows for texts with exact copies, so only those are shuffled to deduplicate.
    """
    load = ceil(octet_length("text") / TEXT_BYTES) / texts_per_block
    joined = (
        lookup_join(texts, members, ["id", "digest"], "inner")
        .drop("digest")
        .withColumn("load", load)
    )
    materialized = materialize_columnar(joined)
    has_duplicates = col("copies") > 1
    return (
        materialized.where(~has_duplicates)
        .union(materialize_columnar(materialized.where(has_duplicates).distinct()))
        .drop("copies")
    )


def _node_hash() -> Column:
    return xxhash64("node")
