"""Corpus tables in a data directory, each a Parquet file or directory named `<name>.parquet`."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from playmart.files import escape_glob
from playmart.sources.landed import landed_path

FOLDS, HELD_OUT_FOLD = 4, 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels` or `embeddings`."""
    return spark.read.parquet(escape_glob(landed_path(data_dir, name)))


def is_held_out() -> Column:
    """Return true for the quarter of ids held out from training; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)
