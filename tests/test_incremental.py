"""Increments can be repeated, arrive in any grouping and fail, and touch only what they must."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pyarrow.compute as pc
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from petalworks import FLOWERS, cli
from petalworks.functions.literals import create_literal_df
from petalworks.incremental import corrections, loads
from petalworks.incremental.coverage import SourceChanged
from petalworks.incremental.history import ReadingHistory
from petalworks.incremental.merging import INCREMENT, MergedTable
from petalworks.incremental.summary import CorrectedSummary
from petalworks.plans import increments, increments_sql, merged, streams_sql
from petalworks.plans.selections import read_measurements
from petalworks.runtime import BROADCAST_SETTING
from petalworks.sources import publish
from petalworks.sources.catalog import TableNotes, annotate_table, get_table_metadata
from petalworks.sources.inputs import READING_SCHEMA, read_input
from petalworks.sources.maintenance import compact_files
from tests import awkward
from tests.support import assert_matches_sql, assert_rows_equal, with_task_failure

pytestmark = pytest.mark.usefixtures("few_partitions")

INCREMENTAL_JOB_SQL = {
    increments.merge_silver_increments: increments_sql.MERGED_SILVER_ROWS,
    increments.extend_record_ids: increments_sql.STABLE_RECORD_IDS,
    increments.backfill_daily_summary: increments_sql.DAILY_SUMMARY,
    increments.upsert_corrections: increments_sql.CORRECTED_READINGS,
    increments.propagate_corrections_to_summary: increments_sql.CORRECTED_STATISTICS,
    increments.reading_history: increments_sql.READING_VERSIONS,
}


def add_up(rows, keys):
    return rows.groupBy(*keys).agg(F.sum("n").alias("n"))


@pytest.fixture
def tally(spark, namespace):
    return MergedTable(spark, namespace.table("t"), ["id"], add_up)


@pytest.fixture(scope="module")
def early_dir(tmp_path_factory) -> str:
    """The awkward tables as of their first arrivals, with corrections to readings yet to come."""
    tables, (midseason,) = awkward.tables(), increments.TWO_BATCH_CUTOFFS
    arrived = {
        "iris_measurements": pc.field("received_at") < midseason,
        "iris_landed": pc.field("_ingestion_timestamp") < midseason,
        "iris_corrections": pc.field("received_at") < datetime(2025, 9, 5, tzinfo=UTC),
    }
    early = {
        name: tables[name].filter(condition) for name, condition in arrived.items()
    }
    return awkward.write(tmp_path_factory.mktemp("early"), early)


def make_ones_df(spark, start, end):
    return spark.range(start, end).selectExpr("id", "1L AS n")


def test_a_load_is_stored_once_also_after_a_failed_attempt(spark, namespace):
    table = namespace.table("bronze")
    loads.append_bronze(spark.range(2), table, 1)
    first_files = set(namespace.read("bronze").inputFiles())
    with pytest.raises(PySparkException, match="made up"):
        loads.append_bronze(with_task_failure(spark.range(2, 4)), table, 2)
    for _ in range(2):
        loads.append_bronze(spark.range(2, 4), table, 2)
    loads.append_bronze(spark.range(0), table, 3)
    assert_rows_equal(namespace.read("bronze"), [(0, 1), (1, 1), (2, 2), (3, 2)])
    assert first_files < set(namespace.read("bronze").inputFiles())


def test_a_load_joins_those_of_an_earlier_application(spark, namespace):
    for load_no in (1, 2, 1):
        namespace.detach()
        loads.append_bronze(spark.range(1), namespace.table("bronze"), load_no)
    assert_rows_equal(namespace.read("bronze"), [(0, 1), (0, 2)])


def test_a_merge_writes_only_its_changes_and_counts_an_increment_once(
    spark, namespace, tally
):
    tally.merge(make_ones_df(spark, 0, 4000), increment=1)
    before = set(namespace.read("t").inputFiles())
    for _ in range(2):
        tally.merge(make_ones_df(spark, 0, 4000).filter("id % 100 = 5"), increment=2)
    tally.merge(make_ones_df(spark, 0, 4000), increment=1)
    after = set(namespace.read("t").inputFiles())
    assert before < after and spark.read.parquet(*(after - before)).count() == 40
    assert_rows_equal(tally.read(), [(i, 1 + (i % 100 == 5)) for i in range(4000)])


@pytest.mark.parametrize("broadcast_bytes", [0, 2**26])
def test_folding_and_compacting_change_no_row_and_forget_no_increment(
    spark, configure, tally, broadcast_bytes
):
    configure(BROADCAST_SETTING, broadcast_bytes)
    tally.merge(make_ones_df(spark, 0, 300), increment=1)
    tally.merge(make_ones_df(spark, 200, 400), increment=2)
    tally.fold()
    assert tally.increments().count() == 400
    for increment in (2, 3):
        tally.merge(make_ones_df(spark, 0, 1), increment)
    compact_files(spark, tally.name)
    assert_rows_equal(
        tally.read(), [(i, 1 + (i == 0 or 200 <= i < 300)) for i in range(400)]
    )


@pytest.mark.parametrize("increment", [4, 7])
def test_an_increment_out_of_sequence_is_refused(spark, tally, increment):
    tally.merge(make_ones_df(spark, 0, 3), increment=5)
    with pytest.raises(ValueError, match="expects increment 6"):
        tally.merge(make_ones_df(spark, 0, 3), increment)


def test_a_failed_merge_leaves_the_table_and_can_be_repeated(spark, tally):
    tally.merge(make_ones_df(spark, 0, 2), increment=1)
    with pytest.raises(PySparkException, match="made up"):
        tally.merge(with_task_failure(make_ones_df(spark, 1, 3)), increment=2)
    assert_rows_equal(tally.read(), [(0, 1), (1, 1)])
    tally.merge(make_ones_df(spark, 1, 3), increment=2)
    assert_rows_equal(tally.read(), [(0, 1), (1, 2), (2, 1)])


def test_a_merge_keeps_the_documentation_of_the_table(spark, tally):
    notes = TableNotes("Tally", {"n": "Times seen"}, {"team": "field"})
    tally.merge(make_ones_df(spark, 0, 3), increment=1)
    annotate_table(spark, tally.name, notes)
    tally.merge(make_ones_df(spark, 0, 3), increment=2)
    stored = get_table_metadata(spark, tally.name)
    assert (stored.comment, stored.columns) == (notes.comment, notes.columns)
    assert stored.properties["team"] == "field"


def test_a_key_of_another_type_is_refused_since_it_would_hash_elsewhere(spark, tally):
    tally.merge_next(make_ones_df(spark, 0, 3))
    with pytest.raises(ValueError, match="names and types"):
        tally.merge_next(make_ones_df(spark, 0, 3).selectExpr("int(id) AS id", "n"))


@pytest.mark.parametrize("job", INCREMENTAL_JOB_SQL, ids=lambda job: job.__name__)
def test_a_second_run_takes_in_new_data_and_a_third_changes_nothing(
    spark, namespace, early_dir, awkward_dir, job
):
    def stored_files():
        tables = set(namespace.attach()) - {CorrectedSummary.statistics_table}
        return {file for table in tables for file in namespace.read(table).inputFiles()}

    job(spark, early_dir, namespace.schema)
    early_files = stored_files()
    assert_matches_sql(
        job(spark, awkward_dir, namespace.schema), awkward_dir, INCREMENTAL_JOB_SQL[job]
    )
    files = stored_files()
    assert_matches_sql(
        job(spark, awkward_dir, namespace.schema), awkward_dir, INCREMENTAL_JOB_SQL[job]
    )
    assert stored_files() == files != early_files


def test_jobs_go_on_from_folded_tables(spark, namespace, early_dir, awkward_dir):
    jobs = (increments.propagate_corrections_to_summary, increments.reading_history)
    for job in jobs:
        job(spark, early_dir, namespace.schema)
    cli.main(["fold", "--schema", namespace.schema])
    for table in (
        merged.HISTORY,
        CorrectedSummary.rows_table,
        CorrectedSummary.counts_table,
    ):
        assert namespace.read(table).select(INCREMENT).distinct().count() == 1
    for job in jobs:
        assert_matches_sql(
            job(spark, awkward_dir, namespace.schema),
            awkward_dir,
            INCREMENTAL_JOB_SQL[job],
        )


def test_forty_scattered_corrections_write_a_few_rows_each(
    spark, namespace, typical_dir
):
    def stored_files():
        return {
            file
            for table in namespace.attach()
            for file in namespace.read(table).inputFiles()
        }

    delivered = read_measurements(spark, typical_dir)
    summary = CorrectedSummary(namespace, FLOWERS)
    changes = (
        read_input(spark, typical_dir, "iris_corrections")
        .orderBy("correction_id")
        .limit(40)
    )
    summary.load(delivered)
    before = stored_files()
    summary.apply(delivered, changes)
    assert len(before - stored_files()) == 1
    assert spark.read.parquet(*(stored_files() - before)).count() <= 40 * 11 + 12


def test_a_period_can_be_taken_in_over_several_runs(
    spark, namespace, early_dir, awkward_dir
):
    jobs = (increments.extend_record_ids, increments.backfill_daily_summary)
    early_ids, _ = (
        job(spark, early_dir, namespace.schema, cuts=()).collect() for job in jobs
    )
    ids, days = (job(spark, awkward_dir, namespace.schema, cuts=()) for job in jobs)
    assert_rows_equal(ids.filter("run_no = 1"), early_ids)
    assert_matches_sql(ids, awkward_dir, increments_sql.STABLE_RECORD_IDS)
    assert_matches_sql(days, awkward_dir, increments_sql.DAILY_SUMMARY)


def test_a_change_to_a_period_already_taken_in_is_an_error(
    spark, namespace, awkward_dir, tmp_path
):
    landed = awkward.tables()["iris_landed"]
    awkward.write(tmp_path, {"iris_landed": landed.slice(1)})
    increments.merge_silver_increments(spark, str(tmp_path), namespace.schema)
    with pytest.raises(
        SourceChanged, match="took in 449 rows, but the source now has 450"
    ):
        increments.merge_silver_increments(spark, awkward_dir, namespace.schema)


def test_a_late_change_takes_its_place_in_the_history(spark, namespace):
    def day(number):
        return datetime(2025, 9, number, tzinfo=UTC)

    def add(*changes):
        rows = [
            (7, n, kind, day(n), float(n), None, None, None, 0) for n, kind in changes
        ]
        change = "correction_id long, change_type string, corrected_at timestamp"
        layout = f"measurement_id long, {change}, {READING_SCHEMA}"
        history.add_changes(create_literal_df(spark, rows, layout))

    history = ReadingHistory(spark, namespace.table("history"), FLOWERS)
    add((2, "upsert"), (8, "upsert"))
    add((4, "upsert"), (6, "delete"), (8, "upsert"))
    original = [(7, 0.0, None, None, None, 0)]
    history.add_readings(
        create_literal_df(spark, original, f"measurement_id long, {READING_SCHEMA}")
    )
    assert_rows_equal(
        history.versions().select("version_no", "valid_from", "valid_to"),
        [
            (1, None, day(2)),
            (2, day(2), day(4)),
            (3, day(4), day(6)),
            (4, day(8), None),
        ],
    )
    for number, held in {1: [0.0], 4: [4.0], 6: [], 9: [8.0]}.items():
        assert_rows_equal(
            history.as_of(day(number)).select("sepal_length_cm"), zip(held)
        )


def test_ids_stay_put_and_a_run_without_new_rows_adds_nothing(spark, namespace):
    for run_no, names in enumerate(["db", "abc", "ad", "e"], start=1):
        rows = create_literal_df(spark, zip(names), "name string")
        loads.append_with_surrogate_ids(rows, namespace.table("ids"), ["name"], run_no)
    expected = [("b", 1, 1), ("d", 2, 1), ("a", 3, 2), ("c", 4, 2), ("e", 5, 4)]
    assert_rows_equal(namespace.read("ids"), expected)


def test_a_backfill_rewrites_only_the_days_it_touches(spark, namespace):
    def merge(run_no, *readings):
        rows = [
            (x, x, x, x, 0, name, datetime(2025, 5, d, tzinfo=UTC))
            for d, name, x in readings
        ]
        df = create_literal_df(
            spark, rows, f"{READING_SCHEMA}, species string, time timestamp"
        )
        loads.merge_daily_summary(df, namespace.table("days"), FLOWERS, "time", run_no)
        return set(namespace.read("days").inputFiles())

    first = merge(
        1, (1, "setosa", 1.0), (2, "setosa", 1.0), (2, "setosa", 2.0), (2, "other", 9.0)
    )
    second = merge(2, (2, "setosa", 6.0))
    assert merge(2, (2, "setosa", 6.0)) == second
    assert ["day=2025-05-01" in file for file in first & second] == [True]
    assert_rows_equal(
        namespace.read("days").select(
            "day", "reading_count", "avg_petal_width_cm", "written_in_run"
        ),
        [
            (date(2025, 5, 1), 1, 1.0, 1),
            (date(2025, 5, 2), 3, 3.0, 2),
            (date(2025, 5, 2), 1, 9.0, 2),
        ],
    )


def test_merged_silver_does_not_depend_on_the_cuts_or_on_a_rerun(
    spark, namespace, awkward_dir
):
    cuts = [datetime(2025, 6, 1, tzinfo=UTC)]
    for _ in range(2):
        merged = increments.merge_silver_increments(
            spark, awkward_dir, namespace.schema, cuts
        )
        assert_matches_sql(merged, awkward_dir, increments_sql.MERGED_SILVER_ROWS)


def test_applying_the_same_corrections_again_changes_nothing(
    spark, namespace, awkward_dir
):
    increments.upsert_corrections(spark, awkward_dir, namespace.schema)
    again = increments.upsert_corrections(spark, awkward_dir, namespace.schema)
    assert_matches_sql(again, awkward_dir, increments_sql.CORRECTED_READINGS)


def test_older_corrections_that_arrive_later_lose(spark, namespace, awkward_dir):
    changes = read_input(spark, awkward_dir, "iris_corrections")
    for minute in (2, 0, 1):
        part = changes.filter(f"unix_seconds(corrected_at) div 60 % 60 = {minute}")
        corrections.merge_versions(
            corrections.get_latest_changes(part, FLOWERS), namespace.table("t"), FLOWERS
        )
    columns = [
        "measurement_id",
        "correction_id",
        "corrected_at",
        "is_deleted",
        *FLOWERS.measures,
    ]
    versions = corrections.open_version_table(spark, namespace.table("t"), FLOWERS)
    stored = versions.read().select(*columns, "target")
    assert_matches_sql(stored, awkward_dir, streams_sql.LATEST_CORRECTIONS)


@pytest.mark.parametrize(
    "stopped_at", ["clean_rows", "clean_value_counts", "class_statistics"]
)
def test_the_summary_survives_a_stop_between_its_tables_while_more_changes_arrive(
    spark, namespace, awkward_dir, monkeypatch, stopped_at
):
    def write_or_stop(rows, name, *more):
        if name == namespace.table(stopped_at):
            raise OSError("crash made up for the test")
        return write(rows, name, *more)

    delivered = read_measurements(spark, awkward_dir)
    write = publish.write_version
    changes = read_input(spark, awkward_dir, "iris_corrections")
    summary = CorrectedSummary(namespace, FLOWERS)
    summary.load(delivered)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(publish, "write_version", write_or_stop)
        summary.apply(delivered, changes.filter("correction_id > 70"))
    summary.apply(delivered, changes)
    assert_matches_sql(summary.read(), awkward_dir, increments_sql.CORRECTED_STATISTICS)
