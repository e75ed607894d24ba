"""Jobs that run the text operators on a corpus directory.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``conversations``, each as ``<name>.parquet``. These
jobs report on every row, with digests in place of long texts. Call the operators directly to get the full texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyhazard.llm import (
    bpe,
    chat,
    decontamination,
    exact_dedup,
    language_id,
    near_dedup,
    quality,
    suffix_dedup,
    toxicity,
)
from skyhazard.llm.corpus import FLUENT, read_corpus, read_ratings
from skyhazard.llm.minhash import MinHash


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id with the same whitespace-normalised text."""
    return exact_dedup.find_exact_duplicates(read_corpus(spark, data_dir)).drop(
        "doc", "n_chunks"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents and flagging the rest as ``held_out``."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text", "lang")
    model = language_id.fit_language_model(docs.filter(_assign_fold(4) != 2))
    held_out = _assign_fold(4).eqNullSafe(2).alias("held_out")
    return language_id.identify_languages(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def document_grades(
    spark: SparkSession, data_dir: str, min_grade: int = FLUENT
) -> DataFrame:
    """Predict each document's expected grade, its probability of reaching ``min_grade``, and a pass/fail flag.

    The grades are 0 for junk, 1 for fluent but toxic text and 2 for clean text.
    """
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    model = quality.fit_quality_model(docs, read_ratings(spark, data_dir))
    return quality.score_quality(docs, model, min_grade).drop("text")


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 2, threshold: float = 0.8
) -> DataFrame:
    """Map each document to the first document in its connected component of near duplicates."""
    groups = near_dedup.find_near_duplicates(
        read_corpus(spark, data_dir), MinHash(shingle_words, threshold)
    )
    return groups.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    ).drop("doc")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on 80% of the documents and flagging the rest as ``held_out``.

    Uses positive-unlabelled learning: labels supply the confirmed toxic examples and the class prior, and no text
    is assumed to be clean.
    """
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    labels = (
        read_corpus(spark, data_dir, "labels")
        .select("doc_id", "toxic")
        .filter(_assign_fold(5) != 0)
        .distinct()
    )
    is_toxic = F.col("toxic") == 1
    prior = labels.agg(F.avg(is_toxic.cast("double"))).first()[0] or 0.0
    model = toxicity.fit_toxicity_model(
        docs.filter(_assign_fold(5) != 0), labels.filter(is_toxic), prior
    )
    held_out = _assign_fold(5).eqNullSafe(0).alias("held_out")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out, "score", "predicted"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return bpe.encode_documents(
        docs, bpe.read_vocabulary(tokenizer_file), decode=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Remove all copies of repeated passages and report each document's removed byte count and a digest of the rest."""
    return suffix_dedup.remove_repeated_spans(
        read_corpus(spark, data_dir), min_bytes, keep_first=False
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as ChatML after minimum-cost role repair."""
    return chat.format_conversations(read_corpus(spark, data_dir, "conversations"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document overlaps, if any, allowing a few word substitutions."""
    return decontamination.contamination_report(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold by hashing ``doc_id``. Null ids get a null fold and are neither trained on nor held out."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
