"""Test the query plan and staging storage properties that job scalability depends on."""

from __future__ import annotations

import io
import subprocess
import sys
from contextlib import redirect_stdout
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from petalworks import runtime
from petalworks.learning.neighbours import _search_tile
from petalworks.learning.tiling import PointIndex
from petalworks.operators.vectors import _reduce_vectors
from petalworks.plans import (
    analytics,
    estimates,
    features,
    layers,
    models,
    quality,
    steps,
)


def final_plan(df: DataFrame) -> str:
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("\n+- == Initial Plan ==")[0]


def local_files(df: DataFrame) -> list[Path]:
    return [Path(urlparse(file).path) for file in df.inputFiles()]


@pytest.mark.parametrize(
    "job",
    [
        layers.lineitem_gold_features,
        features.assign_record_id,
        features.wide_vector_standardize,
        analytics.measure_drift,
        analytics.region_species_rollup,
    ],
)
def test_plan_has_no_cartesian_product_nested_loop_join_or_python_udf(
    spark, awkward_dir, job
):
    plan = final_plan(job(spark, awkward_dir))
    assert not any(
        node in plan for node in ("CartesianProduct", "NestedLoop", "EvalPython")
    )


@pytest.mark.parametrize(
    "job", [steps.standardize, analytics.zscore_outliers, estimates.approx_percent_rank]
)
def test_fit_and_transform_reuse_shuffle_exchange(spark, typical_dir, job):
    assert "ReusedExchange" in final_plan(job(spark, typical_dir))


@pytest.mark.parametrize(
    "job",
    [
        quality.null_profile,
        quality.row_funnel,
        quality.load_diff,
        features.column_moments,
    ],
)
def test_profiling_jobs_scan_input_once(spark, typical_dir, job):
    assert final_plan(job(spark, typical_dir)).count("FileScan") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, configure, typical_dir):
    configure("spark.sql.maxMetadataStringLength", 1000)
    scan = final_plan(features.column_moments(spark, typical_dir)).split("FileScan")[1]
    assert "IsNotNull(petal_width_cm)" in scan
    assert "In(target, [0,1,2])" in scan
    assert "notes" not in scan


def test_top_n_applies_partial_limit_before_shuffle(spark, typical_dir):
    assert "row_number(), 10, Partial" in final_plan(
        analytics.largest_flowers(spark, typical_dir)
    )


def test_filters_on_derived_columns_do_not_inline_expressions(spark, typical_dir):
    ranks_df = estimates.approx_percent_rank(spark, typical_dir).filter(
        "sepal_width_percentile > 0.9"
    )
    for df in (ranks_df, models.suspect_labels(spark, typical_dir)):
        assert (
            max(len(line) for line in final_plan(df).splitlines() if " Filter " in line)
            < 2000
        )


def test_pickled_task_runs_without_package_installed(tmp_path):
    index = PointIndex(np.eye(2))
    pickled_task = cloudpickle.dumps(
        lambda: (index.radii(np.ones((1, 2))), _search_tile, _reduce_vectors)
    )
    script = "import pickle, sys; sys.modules['petalworks'] = None; pickle.load(sys.stdin.buffer)()"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_task, cwd=tmp_path, check=True
    )


def test_staging_and_checkpoint_files_use_configured_directory(
    spark, configure, tmp_path
):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure(runtime.CHECKPOINT_SETTING, tmp_path)
    assert all(
        tmp_path in file.parents for file in local_files(runtime.stage(spark.range(3)))
    )
    runtime.checkpoint(spark.range(3))
    assert list(tmp_path.glob("*/rdd-*"))


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_working_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_stages_removes_only_files_staged_in_context(spark):
    outer_df = runtime.stage(spark.range(3))
    with runtime.temporary_stages(spark):
        inner_files = local_files(runtime.stage(outer_df))
        assert all(file.exists() for file in inner_files)
    assert not any(file.exists() for file in inner_files)
    assert outer_df.count() == 3


def test_remaining_staging_files_are_removed_on_process_exit(tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(runtime.__file__).parents[1])!r})
from pyspark.sql import SparkSession
from petalworks.runtime import stage
settings = {{"spark.ui.enabled": "false", "spark.checkpoint.dir": {str(tmp_path / "shared")!r}}}
spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
assert "/shared/" in stage(spark.range(3)).inputFiles()[0]
spark.stop()
"""
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, check=True, timeout=300
    )
    assert (tmp_path / "shared").exists() and not list(
        tmp_path.glob("shared/*/stage-*")
    )


def test_default_settings_preserve_session_config_and_revert_on_exit(spark, configure):
    configure("test.chosen", "theirs")
    defaults = {"test.chosen": "ours", "test.open": "ours"}
    with runtime.default_settings(spark, defaults):
        with runtime.default_settings(spark, defaults):
            pass
        assert [spark.conf.get(key) for key in defaults] == ["theirs", "ours"]
    assert [spark.conf.get(key, None) for key in defaults] == ["theirs", None]
