"""Pipeline from raw documents to training tokens: quality filtering, deduplication, decontamination and encoding.

Each stage consumes the previous stage's output. All but the last only filter rows and preserve every input
column. Null text is treated as empty, null ids sort last, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from skyhazard.llm import bpe, decontamination, exact_dedup, near_dedup, quality
from skyhazard.llm.corpus import FLUENT, read_corpus, read_ratings
from skyhazard.sources.tables import write_table
from skyhazard.sources.workspace import resolve_output_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely than not to be low quality. Keep all if none is rated in ``labels``."""
    model = quality.fit_quality_model(docs, read_ratings(spark, sf_dir))
    return quality.drop_low_quality(docs, model, min_grade=FLUENT)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping one row with the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts that share 80% of their five-word shingles, keeping one row with the smallest id per cluster."""
    return near_dedup.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match a 13-word sequence from a ``benchmark`` item with at most two words changed."""
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, ``token_ids``, ``n_tokens`` and the ``decoded`` text a model will see."""
    return bpe.encode_documents(
        docs.select("doc_id", "text"), bpe.read_vocabulary(), decode=True
    ).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table of a corpus directory and return the tokenized documents.

    Each stage's output is written as Parquet under the stage name, in ``output_dir`` or a new shared directory.
    """
    docs = read_corpus(spark, sf_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs
