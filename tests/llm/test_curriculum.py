"""Test the source targets, schedules and sample order of the training mix."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from petalworks.functions.literals import create_literal_df
from petalworks.llm import curriculum, jobs
from petalworks.llm.documents import word_count
from petalworks.runtime import BROADCAST_SETTING
from tests.llm.corpus import edge_case_rows, make_text_df, with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows

# Covers a hot key, a tiny source that hits its epoch cap, a null source and non-ASCII names.
SOURCES = ["hot"] * 300 + ["B"] * 2 + [None] * 90 + ["￿"] * 80 + ["🙂"] * 100
ROWS = [(n, source, n * 37 % 23) for n, source in enumerate(SOURCES)]
EDGE_CASE_ROWS = [
    *ROWS,
    ROWS[1],
    (None, "hot", 9),
    (900, "hot", None),
    (901, "wordless", 0),
]


def make_word_count_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, source string, words long")
    )


def reference_targets(sizes):
    """Allocate the budget by weight, cap sources at their limit and redistribute the excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)}
    capped = {}
    while True:
        remaining_budget, uncapped = (
            sum(sizes.values()) - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        shares = {
            s: remaining_budget * weights[s] / sum(map(weights.get, uncapped))
            for s in uncapped
        }
        newly_capped = {s: 3.0 * sizes[s] for s in uncapped if shares[s] > 3 * sizes[s]}
        if not newly_capped:
            return shares | capped
        capped |= newly_capped


def integrate_schedule(schedule, progress):
    points = np.linspace(0, progress, 2001)
    return np.trapezoid(
        np.interp(points, np.linspace(0, 1, len(schedule)), schedule), points
    )


def cumulative_demand(source, progress):
    return (
        source.target
        * integrate_schedule(source.schedule, progress)
        / integrate_schedule(source.schedule, 1)
    )


@pytest.mark.parametrize(
    "schedules", [jobs.SOURCE_SCHEDULES, ([0, 0, 1, 4], [3, 0, 0, 1])]
)
def test_sample_positions_follow_source_schedules(spark, schedules):
    docs = make_word_count_df(spark, EDGE_CASE_ROWS)
    schedule = curriculum.assign_by_source_rank(schedules)
    sources_df = jobs.plan_mix(docs, docs.words).withColumn("schedule", schedule)
    plan = {row.source: row for row in sources_df.collect()}
    targets = reference_targets({name: row.source_size for name, row in plan.items()})
    assert {name: row.target for name, row in plan.items()} == pytest.approx(targets)

    samples = curriculum.build_curriculum(docs, sources_df, docs.words).collect()
    sampled_sizes = Counter()
    assert [sample.position for sample in samples] == sorted(
        sample.position for sample in samples
    )
    for sample in samples:
        name = sample.document.source
        midpoint = sampled_sizes[name] + sample.size / 2
        assert cumulative_demand(plan[name], sample.progress) == pytest.approx(
            midpoint, abs=0.01
        )
        total_demand = sum(
            cumulative_demand(source, sample.progress) for source in plan.values()
        )
        assert sample.position == pytest.approx(total_demand, abs=0.05)
        sampled_sizes[name] += sample.size
    assert all(
        abs(sampled_sizes[name] - target) <= 11 for name, target in targets.items()
    )
    assert sampled_sizes["B"] == 3 * plan["B"].source_size
    assert {sample.epoch for sample in samples} == {0, 1, 2}
    assert all(
        sample.size > 0 and sample.document.size == "theirs" for sample in samples
    )


def test_order_depends_on_seed_but_not_on_partitions_or_broadcasts(spark, configure):
    def collect_order(docs, seed=0):
        samples_df = curriculum.build_curriculum(
            docs, jobs.plan_mix(docs, docs.words), docs.words, seed
        )
        return collect_rows(samples_df.select("document.doc_id", "epoch"))

    docs = make_word_count_df(spark, EDGE_CASE_ROWS)
    expected = collect_order(docs)
    assert collect_order(docs, seed=1) != expected
    configure("spark.sql.shuffle.partitions", 3)
    configure(BROADCAST_SETTING, 0)
    assert collect_order(docs.repartition(5)) == expected


def test_physical_plan_uses_range_partitioning_and_no_python_udfs(spark):
    docs = make_word_count_df(spark, ROWS)
    samples_df = curriculum.build_curriculum(
        docs, jobs.plan_mix(docs, docs.words), docs.words
    )
    plan = samples_df._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning(position" in plan
    assert not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow", "SinglePartition")
    )


def test_word_count_splits_on_ascii_whitespace(spark):
    rows = edge_case_rows()
    counts_df = make_text_df(spark, rows).select("doc_id", word_count())
    assert_rows_equal(
        counts_df,
        [(doc_id, len((text or "").encode().split())) for doc_id, text in rows],
    )


@pytest.mark.parametrize("rows", [[], [(1, "a", 0), (2, None, None)]])
def test_input_without_words_yields_empty_curriculum(spark, rows):
    docs = make_word_count_df(spark, rows)
    sources_df = jobs.plan_mix(docs, docs.words)
    assert [row.target for row in sources_df.collect()] == [0.0] * len(rows)
    assert curriculum.build_curriculum(docs, sources_df, docs.words).collect() == []


def test_rejects_too_many_sources(spark):
    with pytest.raises(ValueError, match="more than 2 sources"):
        curriculum.compute_source_stats(
            make_word_count_df(spark, ROWS), F.col("words"), max_sources=2
        )


def test_job_meets_source_targets(spark, typical_dir, sample_documents):
    rows_by_id = {
        row.doc_id: row for row in jobs.curriculum_mix(spark, typical_dir).collect()
    }
    rows_by_source = defaultdict(list)
    for doc in sample_documents:
        row = rows_by_id.pop(doc["doc_id"])
        assert row.size == len(doc["text"].encode().split())
        assert row.taken in {epochs * row.size for epochs in range(4)}
        rows_by_source[doc["source"]].append(row)
    assert not rows_by_id
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(row.source_size == sizes[source] for row in rows)
        assert all(row.target == pytest.approx(target) for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
