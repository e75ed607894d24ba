"""The turbulence intensity scale used in pilot reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Intensities in ascending order of severity; MOD and above count as rough.
INTENSITY_SCALE = ["NEG", "LGT", "LGT-MOD", "MOD", "MOD-SEV", "SEV", "EXTRM"]
SMOOTH_LEVEL = INTENSITY_SCALE.index("NEG") + 1
ROUGH_LEVEL = INTENSITY_SCALE.index("MOD") + 1


def intensity_level(intensity: Column | str = "turbulence_intensity") -> Column:
    """Return the 1-based intensity level, ignoring case and surrounding spaces, or 0 if null or unrecognised."""
    return F.coalesce(
        F.array_position(F.lit(INTENSITY_SCALE), F.upper(F.trim(intensity))).cast(
            "int"
        ),
        F.lit(0),
    )


def intensity_name(level: Column) -> Column:
    """Return the intensity code for a level, or null for 0."""
    return F.get(F.lit(INTENSITY_SCALE), level - 1)


def is_rough(intensity: Column | str = "turbulence_intensity") -> Column:
    """Check whether the intensity is moderate or worse. Never returns null."""
    return intensity_level(intensity) >= ROUGH_LEVEL


def extract_intensity(raw_text: Column | str = "raw_text") -> Column:
    """Extract the highest whole-word intensity code from a raw report's first ``/TB`` field, or null if none."""
    field = F.regexp_extract(raw_text, r"(?i)/TB([^/]*)", 1)
    codes = F.regexp_extract_all(
        field, F.lit(rf"(?i)(?<!\S)(?:{'|'.join(INTENSITY_SCALE)})(?!\S)"), 0
    )
    return intensity_name(F.array_max(F.transform(codes, intensity_level)))
