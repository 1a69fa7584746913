import re

import pytest

from riskdesk.llm.mixing import mix_sources, plan_mixture
from riskdesk.session import session_settings
from riskdesk.workspace import create_small_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    TextGenerator,
    assert_columns_unchanged,
    add_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string, n_chars long"
SETTINGS = {"volume": 1.5, "max_epochs": 2}


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def table(spark, rows):
    return create_small_dataframe(
        spark, [(*row, len(row[1] or "")) for row in rows], DOCUMENT_SCHEMA
    )


@pytest.fixture(scope="module")
def docs(spark):
    generator = TextGenerator()
    sources = ["a"] * 300 + ["B"] * 10 + ["é"] * 120 + [None] * 60 + ["z"] * 90
    return table(
        spark,
        [
            (n, generator.text(generator.randint(1, 40)), s)
            for n, s in enumerate(sources)
        ],
    )


def compute_capped_targets(sizes, weights):
    """Compute per-source targets, redistributing the excess until no source exceeds its cap."""
    targets = {}
    while uncapped := [source for source in sizes if source not in targets]:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, uncapped)
        )
        capped = {
            s: 2 * sizes[s] for s in uncapped if weights[s] * scale > 2 * sizes[s]
        }
        targets |= capped or {source: weights[source] * scale for source in uncapped}
    return targets


def test_samples_each_source_to_its_target(docs):
    plan = plan_mixture(docs, (3, 1, 2), **SETTINGS).collect()
    weights = {"B": 3, "a": 1, "z": 2, "é": 3, None: 1}
    by_source = {
        source: [row for row in plan if row.source == source] for source in weights
    }
    sizes = {
        name: sum(count_words(row.text) for row in rows)
        for name, rows in by_source.items()
    }
    for source, target in compute_capped_targets(sizes, weights).items():
        rows = by_source[source]
        assert (rows[0].source_size, rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert abs(sum(row.taken for row in rows) - target) <= 0.5
        epochs = [row.taken / row.size for row in rows]
        assert max(epochs) <= min(2, min(epochs) + 1)
        assert sum(epoch % 1 > 0 for epoch in epochs) <= 1


def test_sampling_depends_on_seed_not_partitioning(spark, docs):
    def collect_allocations(df, seed):
        return collect_sorted_rows(
            plan_mixture(df, [1], seed=seed, **SETTINGS), "doc_id", "taken"
        )

    baseline = collect_allocations(docs, 0)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert collect_allocations(docs.repartition(5), 0) == baseline
    assert collect_allocations(docs, 1) != baseline


def test_mixture_matches_word_budgets_of_named_sources(docs):
    total_words = sum(count_words(row.text) for row in docs.collect())
    originals = dict(collect_sorted_rows(docs, "doc_id", "text"))
    mixed_rows = mix_sources(
        docs, {"a": 1, None: 3}, volume=8000 / total_words, max_epochs=10
    ).collect()
    for source, budget in (("a", 2000), (None, 6000), ("z", 0)):
        assert (
            sum(count_words(row.text) for row in mixed_rows if row.source == source)
            == budget
        )
    assert all(originals[row.doc_id].startswith(row.text) for row in mixed_rows)
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
    assert sum(row.text != originals[row.doc_id] for row in mixed_rows) <= 2


def test_handles_edge_case_rows(spark):
    rows = [(1, None, "empty"), (2, " \t", "empty"), (None, "x " * 300_000, None)]
    rows += [(3, " one word\ttwo\n", "twice")] * 2
    docs = add_conflicting_columns(table(spark, rows), "_plan", "left", "range", "size")
    plan_df = plan_mixture(docs, [1], **SETTINGS)
    assert collect_sorted_rows(plan_df, "doc_id", "size", "source_size", "taken") == [
        *[
            (None, 300_000, 300_000, 449_998),
            (1, 0, 0, 0),
            (2, 0, 0, 0),
            (3, 2, 4, 4),
            (3, 2, 4, 4),
        ]
    ]
    mixed_df = mix_sources(docs, [1], **SETTINGS)
    assert mixed_df.columns == docs.columns and mixed_df.count() == 6
    assert_columns_unchanged(mixed_df, docs)


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(table(spark, []), [1], **SETTINGS).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        plan_mixture(table(spark, []), [1, -1], **SETTINGS)
