"""Run a corpus job over a folder that holds documents.parquet or embeddings.parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from petalworks.llm import jobs
from petalworks.runtime import temporary_stages, write_files

JOBS = {
    job.__name__: job
    for job in (
        jobs.secret_scan,
        jobs.language_id,
        jobs.nearest_embeddings,
        jobs.repeated_passages,
        jobs.lattice_likelihood,
        jobs.simhash_dedup,
        jobs.exact_dedup,
        jobs.curriculum_mix,
        jobs.ring_shards,
        jobs.bpe_round_trip,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m petalworks.llm", description=__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data-dir", required=True, help="folder with the input table")
    parser.add_argument(
        "--output", help="new folder for the result as Parquet; default: show it"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    with temporary_stages(spark):
        result = JOBS[args.job](spark, args.data_dir)
        if args.output:
            write_files(result, args.output)
        else:
            result.show()
