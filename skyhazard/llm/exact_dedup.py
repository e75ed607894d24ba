"""Exact deduplication with content-defined chunking, using only built-in expressions.

A text is split wherever two adjacent words hash to a chosen value, so a passage produces the same chunks regardless
of its offset. Chunks are shuffled once, after map-side deduplication, to check for fingerprint collisions. Each
document is then represented by its deduplication key: the ordered list of its chunk fingerprints, about 1% of
its size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.llm.corpus import doc_key, mark_duplicates, drop_marked_duplicates
from skyhazard.llm.staging import Stage, broadcast_if_small, staging
from skyhazard.sources.workspace import materialize

# Matches any run of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_SPACE = r"\s(?:\s+|(?<! ))"


def find_exact_duplicates(
    docs: DataFrame, chunk_words: int = 128, fingerprint_bits: int = 64
) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest id in its group), ``group_size``,
    ``kept``, ``text_sha256`` of the normalised text, ``n_chunks`` and the ``doc`` key. Neither tuning parameter
    affects the groups: ``chunk_words`` is the mean chunk size, and fingerprints are checked for collisions.

    Null text is treated as empty, and null ids sort last. Exactly one row per group is kept, even if several
    share the smallest id. Empty input gives an empty result.
    """
    with staging(docs.sparkSession) as stage:
        chunked = stage(chunk_documents(docs, chunk_words, fingerprint_bits))
        marked = mark_duplicates(
            _build_dedup_keys(chunked, stage), ["fingerprints", "literals"]
        )
        columns = [
            "keep_id",
            "group_size",
            "kept",
            "text_sha256",
            F.size("fingerprints").alias("n_chunks"),
        ]
        return materialize(marked.select("doc.doc_id", *columns, "doc"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, leaving all columns unchanged."""
    return drop_marked_duplicates(docs, find_exact_duplicates(docs))


def chunk_documents(
    docs: DataFrame, chunk_words: int = 128, fingerprint_bits: int = 64
) -> DataFrame:
    """Split each document into ``chunks`` and compute their ``fingerprints``.

    Joining the chunks with spaces reconstructs the normalised text.
    """
    normalised = F.regexp_replace(
        F.coalesce(docs["text"].cast("string"), F.lit("")), _IRREGULAR_SPACE, " "
    )
    words, boundaries = F.col("words"), F.col("cuts")

    def extract_chunk(start: Column, index: Column) -> Column:
        end = F.coalesce(F.get(boundaries, index + 1), F.size(words))
        # Avoid ``slice``: inside a lambda, it would unpack the entire word array for every chunk.
        return F.concat_ws(
            " ",
            F.transform(F.sequence(start, end - 1), lambda position: words[position]),
        )

    def compute_fingerprint(chunk: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - fingerprint_bits)

    def has_min_gap(boundary: Column, index: Column) -> Column:
        # Without a minimum gap, a run of one repeated word could be split after every occurrence.
        return (index == 0) | (
            boundary - F.get(boundaries, index - 1) > chunk_words // 16
        )

    return (
        docs.select(doc_key(docs).alias("doc"), normalised.alias("text"))
        .select(
            "doc",
            F.sha2("text", 256).alias("text_sha256"),
            F.split("text", " ").alias("words"),
        )
        .withColumn("cuts", _candidate_chunk_boundaries(words, chunk_words))
        .withColumn("cuts", F.filter(boundaries, has_min_gap))
        .select(
            "doc", "text_sha256", F.transform(boundaries, extract_chunk).alias("chunks")
        )
        .withColumns(
            {
                "fingerprints": F.transform("chunks", compute_fingerprint),
                "row": F.monotonically_increasing_id(),
            }
        )
    )


def _candidate_chunk_boundaries(words: Column, chunk_words: int) -> Column:
    def is_chunk_start(index: Column) -> Column:
        return (index == 0) | (
            F.hash(F.get(words, index - 1), F.get(words, index)) % chunk_words == 0
        )

    return F.filter(F.sequence(F.lit(0), F.size(words) - 1), is_chunk_start)


def _build_dedup_keys(chunked: DataFrame, stage: Stage) -> DataFrame:
    """Build deduplication keys that are equal only for identical normalised texts.

    A fingerprint is collision-free if its minimum and maximum chunks are equal. Chunks with colliding
    fingerprints are included verbatim in the key's ``literals`` column.
    """
    pairs = F.arrays_zip(
        F.col("fingerprints").alias("fingerprint"), F.col("chunks").alias("chunk")
    )
    chunks = chunked.select("row", F.posexplode(pairs).alias("position", "use")).select(
        "row", "position", "use.*"
    )
    uniqueness = chunks.groupBy("fingerprint").agg(
        (F.min("chunk") == F.max("chunk")).alias("unique")
    )
    collisions = stage(uniqueness.filter(~F.col("unique")).select("fingerprint"))
    literals = (
        chunks.join(broadcast_if_small(collisions), "fingerprint")
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "chunk")))["chunk"].alias(
                "literals"
            )
        )
    )
    dedup_keys = chunked.drop("chunks").join(literals, "row", "left")
    return dedup_keys.withColumn(
        "literals", F.coalesce("literals", F.array().cast("array<string>"))
    )
