"""Near-duplicate detection using MinHash LSH, with every edge verified against the full shingle sets.

Documents with identical shingle sets collapse into one node. Nodes that share a bucket are then linked in two
passes, so the cost of a large near-duplicate cluster is roughly linear in its size rather than quadratic:

1. Compare each node with the representative (smallest node) of each of its buckets. This links most of each cluster.
2. In buckets that still span multiple components, compare each node with all nodes of larger components.
   This covers every edge that could merge two components and skips comparisons within a component.

The second pass compares a *probe* node with an array of targets (``hosts``) in one row, without exploding pairs.
Shingle sets are larger than their texts, so both passes pick candidates on narrow rows and shuffle only their sets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.llm.corpus import doc_key, mark_duplicates, drop_marked_duplicates
from skyhazard.llm.key_filter import join_keys
from skyhazard.llm.minhash import SKETCH_TYPE, MinHash
from skyhazard.llm.staging import Stage, broadcast_if_small, staging, summary
from skyhazard.llm.star_components import connected_components
from skyhazard.llm.texts import map_texts
from skyhazard.sources.workspace import materialize

# Approximate size of one ``hosts`` array: signatures per tile and shingles per block.
TILE_SIGNATURES = 256
BLOCK_SHINGLES = 50_000


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Group documents into connected components by text similarity.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in the
    group), ``kept``, ``group_size`` and the document key ``doc``.

    A text that is null or has no words forms its own group. Null IDs sort last. Exactly one row per group is
    kept, even if several share the smallest ID, and sharing an ID does not by itself link rows. Empty input
    produces an empty result.
    """
    with staging(docs.sparkSession) as stage:
        rows = _compute_sketches(docs, minhash, stage)
        nodes = rows.filter(F.col("row") == F.col("node"))
        members = stage(_find_shared_buckets(nodes))
        candidates = stage(_select_candidates(nodes, members))
        shingle_sets = stage(
            _build_shingle_sets(
                docs,
                candidates,
                _match_bucket_representatives(members, candidates, minhash),
                minhash,
            )
        )
        roots = connected_components(
            _build_representative_edges(shingle_sets, minhash), stage
        )

        node_blocks = stage(_assign_blocks(candidates, roots))
        probes = _find_candidate_blocks(members, node_blocks, minhash, stage)
        final_roots = connected_components(
            _verify_candidate_edges(probes, node_blocks, shingle_sets, minhash, stage),
            stage,
        )

        rows = rows.select("row", "doc", "n_shingles", F.col("node").alias("component"))
        marked = mark_duplicates(
            _resolve_component_roots(
                _resolve_component_roots(rows, roots), final_roots
            ),
            ["component"],
        )
        columns = [
            "n_shingles",
            F.col("keep_id").alias("component_id"),
            "kept",
            "group_size",
        ]
        return materialize(marked.select("doc.doc_id", *columns, "doc"))


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all input columns unchanged."""
    return drop_marked_duplicates(docs, find_near_duplicates(docs, minhash))


def _compute_sketches(docs: DataFrame, minhash: MinHash, stage: Stage) -> DataFrame:
    """Compute each row's sketch, ``row`` ID and ``node`` (the smallest row ID with the same shingle set)."""
    sketches = docs.select(
        doc_key(docs).alias("doc"),
        map_texts(docs["text"], minhash.sketch, SKETCH_TYPE).alias("of"),
    )
    rows = stage(
        sketches.select(F.monotonically_increasing_id().alias("row"), "doc", "of.*")
    )
    digest_groups = (
        rows.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min("row").alias("node"), F.count("*").alias("n"))
    )
    duplicate_digests = broadcast_if_small(
        stage(digest_groups.filter(F.col("n") > 1).drop("n"))
    )
    return rows.join(duplicate_digests, "digest", "left").withColumn(
        "node", F.coalesce("node", "row")
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` of every multi-node ``bucket``, with the bucket's representative as ``first``."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = summary(
        members, ["bucket"], F.min("node").alias("first"), F.count("*").alias("n")
    )
    return members.join(buckets.filter(F.col("n") > 1).drop("n"), "bucket")


def _select_candidates(nodes: DataFrame, members: DataFrame) -> DataFrame:
    return nodes.select("node", "doc", "n_shingles", "signature").join(
        members.select("node").distinct(), "node"
    )


def _match_bucket_representatives(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Collect each node's bucket representatives that pass the signature filter as ``firsts``, at most one per band.

    A representative matched by any other node also appears in its own list.
    """
    pairs = (
        members.filter(F.col("node") != F.col("first"))
        .select("node", "first")
        .distinct()
    )
    representatives = candidates.select(
        F.col("node").alias("first"), F.col("signature").alias("host")
    )
    signatures_match = minhash.signatures_agree(F.col("host"), F.col("signature"))
    matched_pairs = (
        pairs.join(candidates, "node")
        .join(representatives, "first")
        .filter(signatures_match)
    )
    endpoints = matched_pairs.select(
        F.explode(F.array("node", "first")).alias("node"), "first"
    )
    return endpoints.groupBy("node").agg(F.collect_set("first").alias("firsts"))


def _build_shingle_sets(
    docs: DataFrame, candidates: DataFrame, matches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compute each candidate's ``shingles``, joining ``firsts`` while the texts are already partitioned by node."""
    texts = join_keys(
        docs.select("doc_id", "text"),
        doc_key(docs),
        candidates,
        "doc",
        "inner",
        row_bytes=256,
    )
    texts = texts.dropDuplicates(["node"]).join(matches, "node", "left")
    return texts.select(
        "node",
        "firsts",
        map_texts(F.col("text"), minhash.shingles, "array<bigint>").alias("shingles"),
    )


def _build_representative_edges(shingle_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return edges from each node to the representatives in ``firsts`` that meet the Jaccard threshold."""
    exploded = shingle_sets.withColumn("first", F.explode("firsts"))
    is_representative = F.col("node") == F.col("first")
    representatives = exploded.filter(is_representative).select(
        "first", F.col("shingles").alias("host")
    )
    matches = (
        exploded.filter(~is_representative)
        .join(representatives, "first")
        .filter(_has_sufficient_overlap(F.col("host"), F.size("host"), minhash))
    )
    return matches.select(F.col("node").alias("a"), F.col("first").alias("b"))


def _verify_candidate_edges(
    probes: DataFrame,
    node_blocks: DataFrame,
    shingle_sets: DataFrame,
    minhash: MinHash,
    stage: Stage,
) -> DataFrame:
    """Return an edge between components for each ``(node, block)`` probe whose block contains a similar shingle set.

    A block belongs to a single component, so a probe can stop at the first match. Overlap with the union of a block's
    sets is an upper bound on overlap with any one of them, which prunes most false positives in one comparison.
    """

    def join_shingle_sets(nodes: DataFrame) -> DataFrame:
        staged_nodes = stage(nodes.select("node", "block", "component", "signature"))
        return join_keys(
            shingle_sets,
            shingle_sets["node"],
            staged_nodes,
            "node",
            "inner",
            row_bytes=256,
        )

    probes = stage(probes.distinct())
    targets = F.col("hosts")
    blocks = stage(
        join_shingle_sets(node_blocks.join(probes.select("block").distinct(), "block"))
        .groupBy("block")
        .agg(
            F.min("component").alias("b"),
            F.min(F.size("shingles")).alias("smallest"),
            F.collect_list(F.struct("signature", "shingles")).alias("hosts"),
        )
        .withColumn(
            "together",
            F.when(
                F.size(targets) > 1, F.array_distinct(F.flatten(targets["shingles"]))
            ),
        )
    )

    def is_similar(target: Column) -> Column:
        signatures_match = minhash.signatures_agree(
            target["signature"], F.col("signature")
        )
        return signatures_match & _has_sufficient_overlap(
            target["shingles"], F.size(target["shingles"]), minhash
        )

    may_match = F.isnull("together") | _has_sufficient_overlap(
        F.col("together"), F.col("smallest"), minhash
    )
    joined = join_shingle_sets(probes.join(node_blocks.drop("block"), "node")).join(
        blocks, "block"
    )
    return joined.filter(may_match & F.exists(targets, is_similar)).select(
        F.col("component").alias("a"), "b"
    )


def _has_sufficient_overlap(other: Column, size: Column, minhash: MinHash) -> Column:
    """Check whether ``shingles`` overlaps ``other`` enough to meet the Jaccard threshold for a set of this ``size``."""
    return minhash.enough_in_common(
        F.size(F.array_intersect(other, "shingles")), F.size("shingles"), size
    )


def _assign_blocks(candidates: DataFrame, roots: DataFrame) -> DataFrame:
    """Assign each node its ``component``, the component's ``rank`` by size, and a ``block`` within the component."""
    nodes = _resolve_component_roots(
        candidates.select(
            "node", "n_shingles", "signature", F.col("node").alias("component")
        ),
        roots,
    )
    nodes = nodes.join(
        summary(nodes, ["component"], F.sum("n_shingles").alias("size")), "component"
    )
    block = F.struct(
        "component", _node_salt(F.col("size"), BLOCK_SHINGLES).alias("share")
    ).alias("block")
    return nodes.select(
        "node",
        "signature",
        "component",
        F.struct("size", "component").alias("rank"),
        block,
    )


def _find_candidate_blocks(
    members: DataFrame, node_blocks: DataFrame, minhash: MinHash, stage: Stage
) -> DataFrame:
    """Pair each ``node`` with every ``block`` of a larger component that has a signature match in a shared bucket.

    If a component has no more blocks than the bucket has nodes, request all its blocks at once instead of per band.
    """
    spans_components = (F.min("component") != F.max("component")).alias("mixed")
    ranked = members.join(node_blocks, "node")
    buckets = summary(
        ranked,
        ["bucket"],
        spans_components,
        F.max("rank").alias("top"),
        F.count("*").alias("n"),
    )
    members = stage(
        members.drop("first")
        .join(buckets.filter("mixed"), "bucket")
        .join(node_blocks, "node")
    )

    n_blocks = F.ceil(F.col("rank.size") / BLOCK_SHINGLES)
    salt = F.col("block.share")
    salt_range = F.when(
        n_blocks <= F.col("n"), F.array(F.lit(0), n_blocks - 1)
    ).otherwise(F.array(salt, salt))
    tile_entry = F.struct(
        "rank",
        "signature",
        F.struct("component", salt_range.alias("shares")).alias("target"),
    )
    tiles = members.withColumn("tile", _node_salt(F.col("n"), TILE_SIGNATURES))
    tiles = summary(
        tiles, ["bucket", "tile"], F.collect_list(tile_entry).alias("hosts")
    )
    tile_ids = F.explode(
        F.sequence(F.lit(0), F.ceil(F.col("n") / TILE_SIGNATURES) - 1)
    ).alias("tile")
    probe_nodes = members.filter(F.col("rank") < F.col("top")).select(
        "bucket", "node", "rank", "signature", tile_ids
    )

    def is_candidate(entry: Column) -> Column:
        return (entry["rank"] > F.col("rank")) & minhash.signatures_agree(
            entry["signature"], F.col("signature")
        )

    matched_targets = F.array_distinct(F.filter("hosts", is_candidate)["target"])
    targets = (
        probe_nodes.join(tiles, ["bucket", "tile"])
        .select("node", F.inline(matched_targets))
        .distinct()
    )
    probes = targets.withColumn(
        "share", F.explode(F.sequence(F.col("shares")[0], F.col("shares")[1]))
    )
    return probes.select("node", F.struct("component", "share").alias("block"))


def _node_salt(total: Column, size_per_salt: int) -> Column:
    """Hash each node to one of ``ceil(total / size_per_salt)`` salt values."""
    return F.pmod(F.xxhash64("node"), F.ceil(total / size_per_salt))


def _resolve_component_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each merged ``component`` with its root."""
    root_lookup = broadcast_if_small(roots.withColumnRenamed("node", "component"))
    return (
        rows.join(root_lookup, "component", "left")
        .withColumn("component", F.coalesce("root", "component"))
        .drop("root")
    )
