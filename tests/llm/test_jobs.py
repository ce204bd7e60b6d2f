"""Test behavior shared by all corpus jobs: edge-case input, task serialization and the CLI."""

import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from petalworks.functions.literals import create_literal_df
from petalworks.llm import cli, repeats
from petalworks.llm.merge_tree import MergeTable
from tests.llm.corpus import DOCUMENT_SCHEMA, edge_case_rows, with_conflicting_columns

# Output schema of each job, excluding the leading `doc_id` column.
PER_DOCUMENT_SCHEMAS = {
    "secret_scan": "n_assign long, n_access long, n_hex long, base_sha256 string, spans string",
    "language_id": "held_out boolean, lang_pred string, score double",
    "repeated_passages": "n_bytes long, n_removed long, n_spans long, kept_sha256 string",
    "lattice_likelihood": (
        "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
        "score double"
    ),
    "simhash_dedup": "fingerprint string, component_id long",
    "exact_dedup": "keep_id long, group_size long, kept boolean, text_sha256 string",
    "curriculum_mix": (
        "size long, source_size long, target double, taken long, first_position double"
    ),
    "ring_shards": "size long, text_crc32 long, law string, shard int, slot long, grown_shard int",
    "bpe_round_trip": "n_tokens long, ids_sha256 string, decoded_sha256 string",
}
LABELS = [("en", "a", 1), (None, None, None)]
ROWS = [(*row, *LABELS[i % 2]) for i, row in enumerate(edge_case_rows())]


@pytest.fixture(scope="module", params=[len(ROWS), 0], ids=["odd", "empty"])
def corpus(spark, tmp_path_factory, request):
    # Deliberately replace one text with invalid UTF-8.
    text = F.expr("IF(doc_id = 5, string(X'61FF2062C3'), text)")
    docs = with_conflicting_columns(
        create_literal_df(spark, ROWS[: request.param], DOCUMENT_SCHEMA)
    )
    data_dir = tmp_path_factory.mktemp("corpus")
    docs.withColumn("text", text).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir), request.param


@pytest.mark.parametrize("job", PER_DOCUMENT_SCHEMAS)
def test_job_returns_one_row_per_edge_case_input_row(spark, corpus, job):
    data_dir, num_rows = corpus
    result = cli.JOBS[job](spark, data_dir)
    assert (
        result.dtypes
        == create_literal_df(
            spark, [], f"doc_id long, {PER_DOCUMENT_SCHEMAS[job]}"
        ).dtypes
    )
    doc_ids = [row.doc_id for row in result.collect()]
    assert sorted(doc_ids, key=str) == sorted(
        (row[0] for row in ROWS[:num_rows]), key=str
    )


def test_pickled_task_runs_without_package_installed(tmp_path):
    merge_table = MergeTable([(0, 0, 1)])
    chunk_text = repeats._chunk_text
    pickled_task = cloudpickle.dumps(
        lambda: (merge_table.merge_words(np.zeros(2), np.array([2])), chunk_text)
    )
    code = "import pickle, sys; sys.modules['petalworks'] = None; pickle.load(sys.stdin.buffer)()"
    subprocess.run(
        [sys.executable, "-c", code], input=pickled_task, cwd=tmp_path, check=True
    )


def test_cli_writes_parquet_output(spark, typical_dir, sample_documents, tmp_path):
    cli.main(
        ["exact_dedup", "--data-dir", typical_dir, "--output", str(tmp_path / "result")]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(sample_documents)
