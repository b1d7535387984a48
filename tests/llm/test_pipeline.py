"""Test each pipeline stage on synthetic cases, and the pipeline end to end."""

from collections import Counter

import pytest

import corpus_pipeline
from axlehouse.llm import decontamination
from axlehouse.llm.latent_space import fit_latent_space
from axlehouse.storage import materialize
from tests.llm.support import EDGE_CASE_ROWS, to_multiset, documents, generate_text
from tests.llm.test_decontamination import (
    BENCHMARK_ITEMS,
    assert_fitted_on,
    benchmark,
    large_corpus,
    make_contaminated_text,
)
from tests.llm.test_toxicity import generate_toxic_text, labels


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labels_df = labels(spark, [(n, int(n < 40)) for n in range(200)])
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark(spark, BENCHMARK_ITEMS).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_affects_only_expected_rows(spark, folder):
    rows = [
        (n, generate_toxic_text(n) if n < 40 else generate_text(n, 150))
        for n in range(200)
    ] + EDGE_CASE_ROWS
    rows += [
        (300, generate_toxic_text(301)),
        (301, generate_text(50, 150).replace(" ", "  ")),
        (302, make_contaminated_text(302, BENCHMARK_ITEMS[5][1])),
        (303, f"{generate_text(303, 60)} password=made-up-for-the-test"),
    ]
    dropped_ids = {
        "toxicity": [*range(40), 300],
        "near_dedup": [301, 901, 902, 905, None],
        "decontamination": [302],
        "secret_scan": [],
    }
    docs = documents(spark, rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, folder), name)
        assert result.dtypes == docs.dtypes
        assert to_multiset(result, "doc_id") + Counter(
            zip(dropped_ids[name])
        ) == to_multiset(docs, "doc_id"), name
        changed = [row[:2] for row in to_multiset(result) - to_multiset(docs)]
        assert changed == [(303, f"{generate_text(303, 60)} password=[REDACTED]")] * (
            name == "secret_scan"
        )
        docs = result
    pieces = corpus_pipeline.pack_related(spark, docs, folder)
    assert to_multiset(pieces.filter("start = 0"), "doc_id") == to_multiset(
        docs, "doc_id"
    )


def test_toxicity_model_trains_when_most_labels_are_unmatched(spark, tmp_path):
    labels_df = spark.range(4_000_000).selectExpr(
        "id AS doc_id", "int(id < 40) AS toxic"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents(
        spark,
        [
            (n, generate_toxic_text(n) if n < 40 else generate_text(n, 150))
            for n in range(200)
        ],
    )
    filtered_df = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert to_multiset(filtered_df, "doc_id") == Counter(zip(range(40, 200)))


def test_decontamination_fits_on_every_document_of_large_corpus(
    spark, folder, monkeypatch
):
    fitted_spaces = []

    def fit_and_record(*args):
        fitted_spaces.append(fit_latent_space(*args))
        return fitted_spaces[-1]

    monkeypatch.setattr(decontamination, "fit_latent_space", fit_and_record)
    clean = large_corpus()
    rows = [*clean, (302, make_contaminated_text(302, BENCHMARK_ITEMS[5][1]))]
    filtered_df = corpus_pipeline.drop_contaminated(
        spark, documents(spark, rows), folder
    )
    assert to_multiset(filtered_df, "doc_id") == Counter(row[:1] for row in clean)
    assert_fitted_on(fitted_spaces[0], rows + BENCHMARK_ITEMS)


def test_rerun_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    input_counts = []

    def drop_lowest_id(spark, docs, sf_dir):
        input_counts.append(docs.count())
        if len(input_counts) == 2:
            raise RuntimeError("cut short")
        return docs.orderBy("doc_id").offset(1)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("one", drop_lowest_id), ("two", drop_lowest_id)]
    )
    documents(spark, [(n, "ba") for n in range(3)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    paths = str(tmp_path), f"{tmp_path}/stages"
    with pytest.raises(RuntimeError, match="cut short"):
        corpus_pipeline.run(spark, *paths)
    assert to_multiset(corpus_pipeline.run(spark, *paths), "doc_id") == Counter([(2,)])
    assert input_counts == [3, 2, 2]


def test_empty_input_returns_no_rows(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
