"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import sample_dir

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CLASHING_NAMES = (
    "doc row node bucket words chunks cuts start end bytes anchor target features seed chat part count n "
    "kept score keep_id group_size component_id spans token_ids n_tokens item_id all_kept one_kept"
).split()


def generate_text(
    seed: int, n_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate a text of random words, some of which occur frequently."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.choice([1, 2, 4, 5, 7])))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_rows() -> Rows:
    """Build rows covering nulls, empty and very long texts, duplicates, and ids shared by several texts."""
    long_text = generate_text(900, 60_000)
    return [
        (901, None),
        (902, ""),
        (903, " \t\n"),
        (904, "\x0b\x0c\r"),
        (905, "12345 !!! \x00"),
        (906, long_text),
        (907, long_text.replace(" ", "\n", 5)),
        (908, generate_text(901, 80)),
        (908, generate_text(901, 80)),
        (909, generate_text(902, 80)),
        (909, generate_text(903, 80)),
        (None, generate_text(902, 80)),
        (None, generate_text(904, 80)),
        (None, None),
        (-(2**63), "Ünï çödé 漢字 🙂 " * 40),
        (2**63 - 1, "a" * 5000),
    ]


def documents(spark: SparkSession, rows: Rows, id_col: str = "doc_id") -> DataFrame:
    """Create a DataFrame of ids and texts, with extra columns to expose column name collisions."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return with_clashing_columns(
        spark.createDataFrame(pa.table({id_col: ids, "text": texts}))
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def read_sample_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{sample_dir(scale)}/{table_name}.parquet").to_pylist()


def read_sample_texts(scale: str = "sf0.01") -> Rows:
    return [
        (row["doc_id"], row["text"]) for row in read_sample_rows("documents", scale)
    ]


def id_sort_key(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def assert_rows(actual: DataFrame, columns: str, expected: list[tuple]) -> None:
    """Assert that the given columns contain exactly the expected rows, ignoring row order."""
    assert sorted(
        map(tuple, actual.select(*columns.split()).collect()), key=repr
    ) == sorted(expected, key=repr)
