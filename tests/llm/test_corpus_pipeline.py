"""Test each pipeline stage on the sample corpus, edge cases and empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from playmart.llm.simhash import simhash_groups
from playmart.llm.tables import read_table
from playmart.scratch import written
from tests.compare import collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, prose, with_conflicting_columns


def ids_of(documents) -> Counter:
    return Counter(doc_id for (doc_id,) in collect_sorted(documents, "doc_id"))


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    tables = [read_table(spark, corpus_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        assert tables[-1].dtypes == tables[0].dtypes
        tables.append(written(stage(spark, tables[-1], corpus_dir)))
    raw, non_toxic, lang_filtered, deduplicated, mixed, encoded = map(ids_of, tables)

    labels = dict(
        collect_sorted(read_table(spark, corpus_dir, "labels"), "doc_id", "toxic")
    )
    misclassified = sum(
        (doc_id in non_toxic) == is_toxic for doc_id, is_toxic in labels.items()
    )
    assert misclassified < 0.02 * len(labels)
    assert lang_filtered <= non_toxic <= raw and len(lang_filtered) > 0.97 * len(
        non_toxic
    )
    assert (
        deduplicated
        == ids_of(simhash_groups(tables[2]).filter("doc_id = component_id"))
        < lang_filtered
    )
    assert set(mixed) < set(deduplicated) and set(mixed.values()) == {1, 2}
    assert encoded == mixed and tables[-1].filter("NOT round_trips").isEmpty()
    assert ids_of(corpus_pipeline.run(spark, corpus_dir)) == encoded


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, corpus_dir, name, stage):
    rows = [*enumerate(EDGE_CASE_TEXTS, 5000), (6000, prose(1, 200_000), "en", "a")]
    rows += [(None, prose(2), "en", None)] * 2 + [
        (6000, prose(3, lang="de"), "de", "b")
    ] * 2
    documents = with_conflicting_columns(corpus(spark, rows))
    result = written(stage(spark, documents, corpus_dir))
    expected_counts = {
        "language_id": range(5, 9),
        "simhash_dedup": [9],
        "source_mixing": range(10, 21),
    }
    assert result.count() in expected_counts.get(name, [len(rows)])
    assert name == "sentencepiece" or result.dtypes == documents.dtypes
    assert stage(spark, corpus(spark, []), corpus_dir).isEmpty()
