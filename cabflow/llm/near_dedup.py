"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are collapsed into one *node*.
2. Each node is indexed under all of its (coordinate, value) pairs. Nodes that agree in
   ``MinHashConfig.matches`` coordinates must share one of their shortest posting lists, their
   *prefix*.
3. The nodes of each prefix list are assigned to a *bucket* keyed by the list's most central node
   (``host``). Every candidate pair therefore shares a bucket, without being materialized.
4. Within each bucket, tasks count collisions using prefix filtering and skip merging, then verify
   pairs on the full shingle sets. They emit only edges that connect separate components.

Large buckets are split into blocks. Each block is first self-joined, with the host node included,
which connects a near-duplicate cluster in linear time. Nodes that remain outside the bucket's
largest component are then joined with all of its blocks, so no match is lost.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.components import connected_components
from cabflow.llm.documents import (
    pack_row,
    document_key,
    one_based_indexes,
    join_documents,
    unpack_row,
    limit_arrow_batch_size,
    text_or_empty,
)
from cabflow.llm.hot_keys import join_skewed
from cabflow.llm.minhash import BlockIndex, MinHashConfig
from cabflow.llm.ordering import get_shuffle_partitions
from cabflow.operators.sizing import join_lookup
from cabflow.sources.filesystem import materialize, materialize_and_clean_up

# Approximate members per block. A text counts as one extra per _SHINGLES_PER_MEMBER shingles.
BLOCK_SIZE = 400
_SHINGLES_PER_MEMBER = 2048


def find_near_duplicate_groups(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return only ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    The component id is the smallest ``doc_id`` in the connected component, and a row is kept if it
    has that id. A null or blank text has no shingles and matches nothing. The component id is null
    only if every id in the component is null. Duplicate rows get the same result, and long texts
    are never truncated. Empty input produces empty output.
    """
    members = materialize_and_clean_up(
        docs.sparkSession, lambda: _assign_groups(docs, config, block_size)
    )
    canonical_ids = (
        members.filter("linked").groupBy("group").agg(F.min("doc_id").alias("leader"))
    )
    joined = join_skewed(members, materialize(canonical_ids), "group", "left")
    component_id = F.coalesce("leader", "doc_id")
    is_canonical = component_id.eqNullSafe(F.col("doc_id"))
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep exactly one copy of the earliest row in each near-duplicate group.

    Rows with a null or blank text match nothing, so they are all retained.
    """
    assignments = materialize_and_clean_up(
        docs.sparkSession, lambda: _assign_groups(docs, config, block_size)
    )
    members = assignments.filter("linked")
    canonical_docs = materialize(
        members.groupBy("group").agg(F.min("doc").alias("first"))
    )
    duplicates = materialize(
        join_skewed(members, canonical_docs, "group")
        .groupBy("doc", (F.col("doc") == F.col("first")).alias("stays"))
        .count()
        .filter("not stays or count > 1")
    )
    keyed = pack_row(docs, doc=document_key())
    unique = join_documents(keyed, duplicates, "left_anti")
    # Materialize the repeated keys separately so their small size is known and no text is shuffled.
    repeated = join_documents(
        keyed, materialize(duplicates.filter("stays")), "left_semi"
    )
    return unpack_row(unique.union(repeated.dropDuplicates(["doc"])))


def _assign_groups(
    docs: DataFrame, config: MinHashConfig, block_size: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``doc``, ``n_shingles``, ``group`` and ``linked`` flag."""
    signatures = materialize(_compute_signatures(docs, config))
    duplicate_sets = materialize(
        signatures.filter("n_shingles > 0")
        .groupBy("set_hash")
        .agg(F.min("number").alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    rows = join_lookup(
        signatures, duplicate_sets, ["set_hash"], "left", spread_by=["number"]
    )
    rows = rows.withColumn("node", F.coalesce("first", "number"))
    nodes = rows.filter("node = number")

    node_buckets = _assign_candidate_buckets(
        nodes.select("node", F.explode("signature").alias("list")), config
    )
    candidate_nodes = nodes.select("node", "doc", "n_shingles").join(
        node_buckets, "node"
    )
    texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    candidates = (
        join_documents(texts, materialize(candidate_nodes))
        .dropDuplicates(["node"])
        .drop("doc")
    )
    components = _cluster_candidates(materialize(candidates), config, block_size)

    node_roots = components.select(
        F.explode(F.array("node", "root")).alias("node"), "root"
    ).distinct()
    return join_skewed(rows, materialize(node_roots), "node", "left").select(
        "doc_id",
        "doc",
        "n_shingles",
        F.coalesce("root", "node").alias("group"),
        F.coalesce("root", "first").isNotNull().alias("linked"),
    )


def _compute_signatures(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    def compute_minhash(texts: pa.Array) -> pa.Array:
        fields = {"n_shingles": pa.int64(), "set_hash": pa.binary()}
        return pa.array(
            [
                (
                    len(shingles),
                    xxhash.xxh3_128_digest(shingles),
                    config.signature(shingles),
                )
                for shingles in config.shingle_sets(texts)
            ],
            pa.struct(fields | {"signature": pa.list_(pa.int64())}),
        )

    limit_arrow_batch_size(docs.sparkSession)
    minhash_udf = F.arrow_udf(
        compute_minhash,
        "struct<n_shingles long, set_hash binary, signature array<long>>",
    )
    signatures = docs.select(
        "doc_id", document_key().alias("doc"), minhash_udf(text_or_empty()).alias("set")
    )
    return signatures.select(
        "doc_id", "doc", "set.*", F.monotonically_increasing_id().alias("number")
    )


def _assign_candidate_buckets(postings: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return the bucket keys (``hosts``) of each ``node`` whose prefix overlaps another node's."""
    list_sizes = (
        postings.groupBy("list").agg(F.count("*").alias("size")).filter("size > 1")
    )
    # Singleton lists are the shortest, so they use up the first prefix slots but yield no pairs.
    prefix_length = F.size("lists") - config.matches + 1
    prefix = F.slice("lists.list", 1, prefix_length)
    prefixes = materialize(
        join_skewed(postings, materialize(list_sizes), "list")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("size", "list"))).alias("lists"),
            F.sum("size").alias("centrality"),
        )
        .filter(prefix_length > 0)
        .select("node", "centrality", F.explode(prefix).alias("list"))
    )
    bucket_keys = (
        prefixes.groupBy("list")
        .agg(
            F.max(F.struct("centrality", "node")).alias("best"),
            F.count("*").alias("size"),
        )
        .filter("size > 1")
        .select("list", F.col("best.node").alias("host"))
    )
    bucketed = join_skewed(prefixes, materialize(bucket_keys), "list")
    return bucketed.groupBy("node").agg(F.collect_set("host").alias("hosts"))


def _cluster_candidates(
    candidates: DataFrame, config: MinHashConfig, block_size: int
) -> DataFrame:
    """Return the connected components of all within-bucket matches, as ``node`` and ``root``."""
    load = (1 + F.floor(F.col("n_shingles") / _SHINGLES_PER_MEMBER)).alias("load")
    bucketed = candidates.select(F.explode("hosts").alias("host"), "node", load, "text")
    num_blocks = F.ceil(F.sum("load") / block_size).cast("int")
    buckets = bucketed.groupBy("host").agg(num_blocks.alias("blocks"))
    large_buckets = materialize(buckets.filter("blocks > 1"))

    members = join_lookup(bucketed, large_buckets, ["host"], "left", ["node"]).fillna(
        {"blocks": 1}
    )
    node_block = _block_number(F.col("blocks"))
    all_blocks = one_based_indexes(F.col("blocks"))
    block_ids = F.when(F.col("node") == F.col("host"), all_blocks).otherwise(
        F.array(node_block)
    )
    within_block = members.withColumn(
        "seats",
        F.transform(block_ids, lambda block: _block_assignment(block, True, True)),
    )
    components = connected_components(
        _join_blocks(within_block.withColumn("class", F.col("node")), config)
    )

    large_bucket_members = join_lookup(
        members.filter("blocks > 1"), components, ["node"], "left", spread_by=["host"]
    )
    labeled = large_bucket_members.withColumn("class", F.coalesce("root", "node"))
    num_probe_blocks = F.ceil((F.sum("load") - F.max("load")) / block_size).cast("int")
    disconnected_buckets = materialize(
        labeled.groupBy("host", "class")
        .agg(F.sum("load").alias("load"))
        .groupBy("host")
        .agg(
            F.max_by("class", "load").alias("largest"),
            num_probe_blocks.alias("stray_blocks"),
        )
        .filter("stray_blocks > 0")
    )
    if disconnected_buckets.isEmpty():
        return components
    as_target = F.transform(
        one_based_indexes(F.col("stray_blocks")),
        lambda probe_block: _block_assignment(
            _block_pair_id(probe_block, node_block), False, True
        ),
    )
    as_probe = F.transform(
        F.filter(all_blocks, lambda _: F.col("class") != F.col("largest")),
        lambda block: _block_assignment(
            _block_pair_id(_block_number(F.col("stray_blocks")), block), True, False
        ),
    )
    cross_block = join_lookup(
        labeled, disconnected_buckets, ["host"], spread_by=["node"]
    )
    edges = _join_blocks(
        cross_block.withColumn("seats", F.concat(as_target, as_probe)), config
    )
    return connected_components(edges.union(components))


def _block_number(num_blocks: Column) -> Column:
    """Hash a node to a 1-based block number within its bucket."""
    return (F.pmod(F.xxhash64("host", "node"), num_blocks) + 1).cast("int")


def _block_pair_id(probe_block: Column, target_block: Column) -> Column:
    """Return a dense id for a (probe block, target block) pair within a bucket."""
    return (probe_block - 1).cast("long") * F.col("blocks") + target_block


def _block_assignment(pair_id: Column, is_probe: bool, is_target: bool) -> Column:
    """Build a struct describing a node's role in the join of one block pair."""
    return F.struct(
        pair_id.cast("long").alias("pairing"),
        F.lit(is_probe).alias("is_probe"),
        F.lit(is_target).alias("is_target"),
    )


def _join_blocks(members: DataFrame, config: MinHashConfig) -> DataFrame:
    def join_block(block: pa.Table) -> pa.Table:
        # Process the host node first, since it tends to have the most matches.
        block = block.take(
            np.argsort(block["node"].to_numpy() != block["host"].to_numpy())
        )
        index = BlockIndex(
            list(config.shingle_sets(block["text"].combine_chunks())), config
        )
        link_args = (
            block[name].to_numpy() for name in ("is_probe", "is_target", "class")
        )
        pairs = np.array(list(index.links(*link_args)), np.int64).reshape(-1, 2)
        edges = block["node"].to_numpy()[pairs]
        return pa.table({"one": edges[:, 0], "other": edges[:, 1]})

    # Assign a bucket's blocks to partitions round-robin. Hashing would distribute them unevenly.
    num_partitions = get_shuffle_partitions(members)
    partition_id = F.pmod(
        F.hash("host") + F.col("pairing"), F.lit(num_partitions)
    ).cast("int")
    assignments = members.select("host", "node", "class", "text", F.inline("seats"))
    partitioned = assignments.withColumn("task", partition_id).repartitionById(
        num_partitions, "task"
    )
    return partitioned.groupBy("task", "host", "pairing").applyInArrow(
        join_block, "one long, other long"
    )
