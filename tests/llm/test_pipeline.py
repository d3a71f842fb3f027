"""Test that each corpus pipeline stage processes the output of the previous stage."""

import random

import corpus_pipeline
from riskloom.llm.token_files import TokenStore
from tests.llm.texts import EDGE_CASE_TEXTS, make_random_words, table

SCHEMA = "doc_id bigint, text string, lang string, source string"


def run_pipeline_stages(spark, data_dir, monkeypatch, doc_rows, benchmark_rows) -> list:
    """Run the pipeline and return the input DataFrame followed by each stage's output."""
    table(spark, doc_rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, benchmark_rows, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    monkeypatch.setattr(
        corpus_pipeline, "fresh_folder", lambda *_: f"{data_dir}/stages"
    )
    manifest_df = corpus_pipeline.run(spark, str(data_dir))
    paths = [
        "documents.parquet",
        *(f"stages/{name}" for name, _ in corpus_pipeline.STAGES[:-1]),
    ]
    return [*(spark.read.parquet(f"{data_dir}/{path}") for path in paths), manifest_df]


def test_injected_documents_are_dropped_at_expected_stage(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    benchmark_item, *clean_texts = [
        " ".join(make_random_words(rng, n_words))
        for n_words in [20, *[100] * 120, 50_000]
    ]
    texts = dict(enumerate(clean_texts)) | dict(
        enumerate([*EDGE_CASE_TEXTS, "so on " * 90], start=200)
    )
    texts |= {
        300: clean_texts[5],
        301: f"{clean_texts[6].upper().replace('Ö', 'ö')} indeed",
    }
    texts |= {400: f"{' '.join(make_random_words(rng, 60))} {benchmark_item}"}
    rows = [
        (n, text, ["en", None][n % 2], [None, "a", "a"][n % 3])
        for n, text in texts.items()
    ]
    rows += [rows[7], (None, clean_texts[8], "en", "a")]

    *stage_dfs, manifest_df = run_pipeline_stages(
        spark, tmp_path, monkeypatch, rows, [(1, benchmark_item), (None, None)]
    )
    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs)
    _, quality_ids, deduplicated_ids, decontaminated_ids, sampled_ids = (
        [row.doc_id for row in df.collect()] for df in stage_dfs
    )
    assert sorted(quality_ids, key=repr) == sorted(
        [*range(121), 7, 300, 301, 400, None], key=repr
    )
    assert sorted(deduplicated_ids) == [*range(121), 400]
    assert sorted(decontaminated_ids) == list(range(121))
    assert set() < set(sampled_ids) < set(decontaminated_ids)
    assert [row.doc_id for row in manifest_df.orderBy("start").collect()] == sorted(
        sampled_ids
    )
    assert TokenStore(spark, manifest_df.first().store).documents().count() == len(
        sampled_ids
    )


def test_empty_input(spark, tmp_path, monkeypatch):
    assert all(
        df.isEmpty() for df in run_pipeline_stages(spark, tmp_path, monkeypatch, [], [])
    )
