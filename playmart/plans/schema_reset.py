"""Drop and recreate the star schema to initialize or reset a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from playmart.quality.inspection import describe_store
from playmart.sinks.store import Store
from playmart.star.tables import STAR_TABLES


def reset_star(spark: SparkSession, location: str) -> DataFrame:
    """Recreate the five star schema tables at `location` as empty tables and describe the store.

    The tables are created with their declared types, keys and required columns, and registered
    as SQL views. Other tables in the store are unaffected. The reset is idempotent.
    """
    store = Store(spark, location)
    store.reset(*STAR_TABLES)
    store.register_views()
    return describe_store(store)
