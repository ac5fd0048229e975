"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SYLLABLES = {
    "en": ["th", "er", "ing", "ou", "sh", "ly", "wh", "ea", "nd", "tion", "ble", "st"],
    "de": [
        "sch",
        "ung",
        "keit",
        "ü",
        "ein",
        "pf",
        "lich",
        "ge",
        "zu",
        "ß",
        "ver",
        "ach",
    ],
    "es": ["ción", "ñ", "que", "ado", "ll", "os", "rr", "mente", "ja", "ez", "bo", "í"],
}
STOPWORDS = {
    "en": ["the", "a", "of"],
    "de": ["der", "die", "und"],
    "es": ["el", "los", "de"],
}
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    row digest node root key _key_hash position salt size count score shard slot turn high low
    ticket target at weight step stratum draw ids place piece_ids perplexity own odd.name
""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "42 17.5 #!",
    "One",
    "ÄÖÜ İstanbul ǅ",
    "😀\x00\u00a0\u2028",
    "漢字かな",
]

_FIELDS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}


def prose(seed: int, words: int = 80, lang: str = "en") -> str:
    """Generate text of pseudo-words in `lang`, interspersed with its stopwords."""
    rng = random.Random(f"{lang}{seed}")

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(STOPWORDS[lang])
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))

    return " ".join(generate_word() for _ in range(words))


def replace_random_words(text: str, seed: int, num_edits: int = 1) -> str:
    """Return `text` with randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) tuples, with optional lang and source."""
    table = pa.Table.from_pylist(
        [dict(zip(_FIELDS, row)) for row in rows], pa.schema(_FIELDS)
    )
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(documents: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal column names, plus a map column."""
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return documents.withColumns(
        {**extra_columns, "tags": create_map(lit("a"), lit(1))}
    )


def min_id_per_component(ids: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the minimum non-null id in each row's connected component. Edges use row indices."""
    components = [{index} for index in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for member in components[src]:
                components[member] = components[src]
    return [
        min({ids[member] for member in component} - {None}, default=None)
        for component in components
    ]


def executed_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the DataFrame's plan requires Python workers on the executors."""
    return any(
        keyword in executed_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
