"""Normalize text and parse locations and file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    octet_length,
    reflect,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    trim,
    url_decode,
    when,
)

from playmart.functions.columns import ColumnOrName, as_column

# Spark bundles ICU for collation support; calling it keeps normalization in the JVM.
_NORMALIZER = "com.ibm.icu.text.Normalizer"


def normalize_text(text: ColumnOrName) -> Column:
    """Normalize to Unicode NFC, lowercase, trim and collapse repeated spaces."""
    text = as_column(text)
    nfc_text = reflect(lit(_NORMALIZER), lit("compose"), text, lit(False))
    has_non_ascii = octet_length(text) > length(text)
    normalized = when(has_non_ascii, nfc_text).otherwise(text)
    return regexp_replace(trim(lower(normalized)), "  +", " ")


def extract_region(location: ColumnOrName) -> Column:
    """Return the text after the last comma of 'Town, REGION', or 'unknown' if there is none."""
    location = as_column(location)
    region = trim(substring_index(location, ",", -1))
    return when(location.contains(",") & (region != ""), region).otherwise("unknown")


def url_to_path(url: ColumnOrName) -> Column:
    """Return the decoded path of a file URL, without scheme or host."""
    encoded_path = regexp_replace(url, "^[^:]+:(//[^/]*)?", "")
    # Escape '+' first: it is literal in a path, but form decoding would turn it into a space.
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def path_depth(path: ColumnOrName) -> Column:
    """Return the number of folders in a relative path."""
    return size(split(path, "/")) - 1


def path_parts(path: ColumnOrName) -> dict[str, Column]:
    """Return the folder, depth and extension of a relative path; missing parts are empty strings."""
    return {
        "folder": regexp_extract(path, r"(?s)\A(.*)/", 1),
        "depth": path_depth(path),
        "extension": regexp_extract(path, r"\.([^./]*)\z", 1),
    }


def is_at_depth(path: ColumnOrName, root: str, depth: int) -> Column:
    """Return true for files nested exactly `depth` folders below the top-level folder `root`."""
    return as_column(path).startswith(f"{root}/") & (path_depth(path) == depth + 1)
