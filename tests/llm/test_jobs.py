"""Tests for the corpus jobs and pipeline, run against the sample tables."""

import re
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from riskdesk.llm import jobs, jobs_sql
from riskdesk.llm.__main__ import main
from riskdesk.llm.corpus import read_table
from riskdesk.workspace import materialize
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import (
    TextGenerator,
    assert_columns_unchanged,
    add_conflicting_columns,
)


def stored(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet")


def join_documents(result_df, data_dir):
    docs = stored(data_dir, "documents").to_pandas()
    joined = result_df.toPandas().merge(docs, on="doc_id", validate="one_to_one")
    assert len(joined) == len(docs)
    return joined


def assign_folds(doc_ids, num_folds):
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.search_embeddings, jobs_sql.NEAREST_VECTORS_SQL),
        (jobs.archive_pages, jobs_sql.ARCHIVED_PAYLOADS_SQL),
    ],
    ids=["search_embeddings", "archive_pages"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    assert_matches_sql(job(spark, sample_dir), statement, sample_dir)


def test_identical_documents_share_a_cluster(spark, sample_dir):
    clusters = join_documents(jobs.group_near_duplicates(spark, sample_dir), sample_dir)
    assert clusters.groupby("text")["class_id"].nunique().max() == 1
    assert clusters["class_id"].nunique() < clusters["text"].nunique()
    assert (
        clusters.groupby("class_id")["doc_id"]
        .transform("min")
        .equals(clusters["class_id"])
    )


def test_detects_license_notices(spark, larger_sample_dir):
    results = join_documents(
        jobs.find_licenses(spark, larger_sample_dir), larger_sample_dir
    )
    for notice, name in [
        ("under the MIT License", "MIT"),
        ("under CC BY-NC 4.0", "CC-BY-NC-4.0"),
    ]:
        has_notice = results["text"].str.contains(notice, regex=False)
        assert has_notice.any() and list(has_notice) == [
            name in licenses for licenses in results["licenses"]
        ]


def test_flags_documents_containing_benchmark_items_as_contaminated(
    spark, larger_sample_dir
):
    results = join_documents(
        jobs.find_benchmark_leaks(spark, larger_sample_dir), larger_sample_dir
    )
    benchmark_items = stored(larger_sample_dir, "benchmark")["text"].to_pylist()
    contains_item = results["text"].str.contains(
        "|".join(map(re.escape, benchmark_items))
    )
    assert contains_item.any() and list(contains_item) == list(results["contaminated"])


def test_predicts_toxicity_for_held_out_documents(spark, larger_sample_dir):
    scored = join_documents(
        jobs.score_toxicity(spark, larger_sample_dir), larger_sample_dir
    )
    assert scored["held_out"].equals(assign_folds(scored["doc_id"], 5) == 0)
    held_out = scored[scored["held_out"]].merge(
        stored(larger_sample_dir, "labels").to_pandas()
    )
    assert (held_out["predicted"] == held_out["toxic"]).mean() > 0.95
    assert held_out[held_out["toxic"] == 1]["predicted"].mean() > 0.6


def test_predicts_language_for_held_out_documents(spark, sample_dir):
    predictions = join_documents(jobs.identify_languages(spark, sample_dir), sample_dir)
    assert predictions["held_out"].equals(assign_folds(predictions["doc_id"], 3) == 1)
    held_out = predictions[predictions["held_out"]]
    assert (held_out["lang_pred"] == held_out["lang"]).mean() > 0.97


def test_shards_include_document_size_and_checksum(spark, larger_sample_dir, output):
    main(["shard_documents", larger_sample_dir, "--result", output])
    assignments = join_documents(spark.read.parquet(output), larger_sample_dir)
    encoded = assignments["text"].str.encode("utf-8")
    assert assignments["size"].equals(encoded.map(len) + 8)
    assert assignments["text_crc32"].equals(encoded.map(zlib.crc32))
    sizes = assignments.groupby("shard")["size"].sum()
    assert (
        len(sizes) == 24
        and (sizes - sizes.mean()).abs().max() <= assignments["size"].max()
    )


def test_mixture_is_150_percent_of_corpus_size(spark, sample_dir):
    plan = jobs.plan_source_mixture(spark, sample_dir).toPandas()
    assert (
        abs(plan["taken"].sum() - 1.5 * plan["size"].sum())
        <= plan["source"].nunique() / 2
    )


@pytest.fixture
def planted_dir(tmp_path):
    """Write a corpus of clean documents (ids 0-99), edge cases and documents to be filtered out."""
    generator = TextGenerator()
    benchmark_item, texts = generator.text(30), {
        doc_id: generator.text(100) for doc_id in range(100)
    }
    # Synthetic toxic documents, marked by a placeholder insult.
    texts |= {
        n: " wazzock ".join(generator.text(20) for _ in range(4))
        for n in range(100, 120)
    }
    texts |= {
        200: texts[1],
        201: generator.edited(texts[2], 1),
        300: f"{generator.text(70)} {benchmark_item}",
    }
    texts |= {400: None, 401: "", None: generator.text(30_000)}
    ids = [*texts, 3]
    columns = {
        "doc_id": ids,
        "text": [texts[n] for n in ids],
        "source": ["a", "b", None] * 50,
    }
    tables = {
        "documents": columns | {"source": columns["source"][: len(ids)]},
        "labels": {
            "doc_id": range(115),
            "toxic": [int(doc_id >= 100) for doc_id in range(115)],
        },
        "benchmark": {"item_id": [1], "text": [benchmark_item]},
    }
    for name, table in tables.items():
        pq.write_table(pa.table(table), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, planted_dir):
    input_df = add_conflicting_columns(
        read_table(spark, planted_dir, "documents"), "size", "score"
    )
    docs, dropped_ids = input_df, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, planted_dir))
        assert output_df.dtypes == input_df.dtypes
        dropped_ids.append(
            [row[0] for row in collect_sorted_rows(docs.exceptAll(output_df), "doc_id")]
        )
        docs = output_df
    assert dropped_ids[:3] == [list(range(100, 120)), [3, 200, 201], [300]]
    assert sum(len(row.text.split()) for row in docs.collect()) == 1.5 * 40_000

    sharded_df = corpus_pipeline.STAGES[-1][1](spark, docs, planted_dir)
    assert_columns_unchanged(sharded_df, input_df)
    columns = "doc_id", "text", "shard", "slot"
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, planted_dir), *columns
    ) == collect_sorted_rows(sharded_df, *columns)


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(stored(sample_dir, name)[:0], tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
