"""Deduplicate stored turbulence reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.operators.keys import alias_columns
from skyhazard.schemas import DOUBLE, REPORT

# Deduplication key: a resent report matches the original on these columns.
REPORT_CONTENT_COLUMNS = [
    name for name in REPORT.names if name != "ingestion_timestamp"
]


def report_content_hash() -> Column:
    """Return the SHA-256 hash of a report's content, which is 32 bytes regardless of text length."""
    # Adding zero normalizes -0.0 to 0.0; the two are equal but serialize differently.
    values = {
        name: F.col(name) + 0.0 if REPORT[name].dataType == DOUBLE else F.col(name)
        for name in REPORT_CONTENT_COLUMNS
    }
    return F.unhex(
        F.sha2(
            F.to_json(F.struct(*alias_columns(values)), {"ignoreNullFields": "false"}),
            256,
        )
    )


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports by content, keeping the first to arrive. Its ``seq`` becomes the ``report_id``."""
    return reports.groupBy(*REPORT_CONTENT_COLUMNS).agg(
        F.min("seq").alias("report_id"),
        F.min_by("ingestion_timestamp", "seq").alias("ingestion_timestamp"),
    )
