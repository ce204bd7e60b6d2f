"""Small input tables covering edge cases. All rows and malformed text are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from petalworks.datasets import FLOWERS

NAN, INF = math.nan, math.inf
LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
TEXT = pa.string()
TIMESTAMP = pa.timestamp("us", "UTC")
READING_COLUMNS = {**dict.fromkeys(FLOWERS.measures, DOUBLE), "target": LONG}
SEASON_START = datetime(2025, 4, 1, tzinfo=UTC)
CUTOFF_TIMES = [
    datetime(2025, month, day, tzinfo=UTC) for month, day in [(5, 15), (6, 1), (7, 1)]
]
DEFAULT_READING = (5.0, 3.0, 1.5, 0.1, 0)

EDGE_CASE_READINGS = [
    (5.1, 3.2, 0.0, 0.1, 0),
    (5.1, 3.2, -0.0, 0.1, 0),
    (NAN, 3.2, 1.4, 0.1, 0),
    (NAN, 3.2, 1.4, 0.1, 0),
    (6.0, INF, 4.4, 1.3, 1),
    (6.0, -1.0, 4.4, 1.3, 1),
    (61.0, 29.0, 44.0, 13.0, 1),
    (6.1, 2.9, 4.4, 0.0, 1),
    (1.001, 2.9, 0.5, 1.2, 1),
    (6.1, 2.9, -1e-20, 1.2, 1),
    (None, 2.9, 4.4, 1.3, 1),
    (2.9, None, 4.4, 1.3, 1),
    (5.0, 3.3, 1.3, None, 0),
    (5.0, 3.3, None, 0.1, 0),
    (7.0, 3.0, None, 2.0, 2),
    (None, NAN, 4.4, 1.3, 1),
    (None, None, None, None, None),
    (NAN, NAN, NAN, NAN, None),
    (5.5, 3.0, 4.0, 1.0, None),
    (5.5, 3.0, 4.0, 1.0, 9),
    (5.5, 3.0, 4.0, 1.0, 3_000_000_000),
    (5.0, 3.0, 1.5, 0.1, 1),
    (7.2, 3.1, 6.0, 2.1, 2),
]

CSV_LINES = [
    "5.1,3.5,1.4,0.2,0",
    "5.1,3.5,1.4,0.2,0",
    '"6.1","2.5e0","+4.",".8","+1"',
    '"",,1E-1,-0.0,-1',
    ",,,,",
    "1,2,3,4,9223372036854775807",
    "",
    "   ",
    "\t",
    "1,2,3,4,9223372036854775808",
    "1,2,3,4,1.0",
    "1,2,3,4,２",
    "1,2,3",
    "1,2,3,4,1,",
    "1;2;3;4;1",
    '1,2,"3,5",4,1',
    '1,2,"3"5,4,1',
    '1,2,3,4,"1',
    "#1,2,3,4,1",
    "4.2 cm,2,3,4,1",
    "sepal_length_cm,sepal_width_cm,petal_length_cm,petal_width_cm,target",
]

JSON_LINES = [
    '{"sepal_length_cm":5,"sepal_width_cm":3.5,"petal_length_cm":1e0,"target":0}',
    ' {"target": 2, "device": {"target": "x", "parts": [1, {}]}, "petal_width_cm": null} ',
    "{}",
    "{}",
    '{"Target": 1, "SEPAL_LENGTH_CM": "other key", "_unparsed": "other key"}',
    '{"target": -9223372036854775808}',
    "",
    "  ",
    "\t",
    "null",
    "7",
    "[]",
    '[{"target": 1}]',
    "{'target': 1}",
    '{"target": 1,}',
    '{"target": 1.0}',
    '{"target": 1e0}',
    '{"target": "1"}',
    '{"target": true}',
    '{"target": 9223372036854775808}',
    '{"sepal_width_cm": "3.5"}',
    '{"sepal_width_cm": ""}',
    '{"sepal_width_cm": [3.5], "target": 1}',
    '{"sepal_width_cm": {"value": 3.5}, "target": 1}',
    '{"target": 1, "sepal_width_cm": 3.',
    '{"target": 1',
    "upload stopped",
]

SHEET_CELLS = [
    *(
        None,
        "",
        " \t",
        "4",
        " +4\t",
        "-007",
        "4.75",
        ".8",
        "3.",
        "2.5E0",
        "1e999",
        "3000000000",
    ),
    *(
        "-2147483648",
        "-9223372036854775808",
        "9223372036854775808",
        "4,2",
        "4.2 cm",
        "NaN",
    ),
    *("Infinity", "1.5d", "0x1p1", "２.５", "4\n", ".", "-", "1e", "1_0"),
]


def table(columns: Mapping[str, pa.DataType], rows: Sequence[Sequence]) -> pa.Table:
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(columns))


def write(output_dir: Path, tables_by_name: Mapping[str, pa.Table]) -> str:
    for name, arrow_table in tables_by_name.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def tables() -> dict[str, pa.Table]:
    """Build the edge-case tables, keyed by name.

    Setosa has a constant petal width, virginica has one valid row, and one reading is heavily
    duplicated.
    """
    rng = random.Random(7)
    return {
        "iris_measurements": _make_measurements(rng),
        "iris_corrections": _make_corrections(rng),
        "iris_landed": _make_landing_records(rng),
        "iris_vectors": _make_vectors(rng),
        "iris_csv_lines": _make_raw_lines([CSV_LINES[-1], *CSV_LINES]),
        "iris_json_lines": _make_raw_lines(JSON_LINES),
        "iris_field_sheets": _make_sheets(rng),
        "field_sites": _make_sites(),
        "lineitem": _make_line_items(rng),
        "embeddings": _make_embeddings(rng),
    }


def _make_reading(rng: random.Random) -> tuple:
    if rng.random() < 0.5:
        return (*(round(rng.gauss(mean, 0.3), 1) for mean in (5.0, 3.4, 1.6)), 0.1, 0)
    return (*(round(rng.gauss(mean, 0.3), 2) for mean in (6.0, 2.8, 4.3, 1.4)), 1)


def _make_measurements(rng: random.Random) -> pa.Table:
    rows = []
    readings = [
        *EDGE_CASE_READINGS,
        *[DEFAULT_READING] * 30,
        *(_make_reading(rng) for _ in range(160)),
    ]
    for measurement_id, reading in enumerate(readings):
        received_at = rng.choice(
            [*CUTOFF_TIMES, *(SEASON_START + timedelta(days=d) for d in (3, 50, 100))]
        )
        delay = rng.choice(
            [timedelta(0), timedelta(hours=24), timedelta(hours=24, microseconds=1)]
        )
        before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
        measured_at = rng.choice([None, before_epoch, *[received_at - delay] * 6])
        notes = rng.choice([None, "", 'two\nlines, "quoted" ±'])
        site_id = rng.choice([None, 1, 1, 1, 2, 3, 404]) if measurement_id else 4
        row = (
            measurement_id,
            measurement_id // 10,
            site_id,
            measured_at,
            received_at,
            *reading,
            notes,
        )
        rows += [row] * (120 if measurement_id == 40 else rng.choice([1, 1, 1, 3]))
    rng.shuffle(rows)
    id_columns = dict.fromkeys(["measurement_id", "batch_id", "site_id"], LONG)
    return table(
        {
            **id_columns,
            "measured_at": TIMESTAMP,
            "received_at": TIMESTAMP,
            **READING_COLUMNS,
            "notes": TEXT,
        },
        rows,
    )


def _make_corrections(rng: random.Random) -> pa.Table:
    rows, start = [], datetime(2025, 9, 1, tzinfo=UTC)
    for correction_id in range(150):
        change_type = rng.choice(
            ["upsert", "upsert", "upsert", "delete", "delete", "UPSERT", "undo"]
        )
        reading = rng.choice(
            [_make_reading(rng), DEFAULT_READING, rng.choice(EDGE_CASE_READINGS)]
        )
        timestamps = (
            start + timedelta(minutes=rng.randrange(3)),
            start + timedelta(rng.randrange(10)),
        )
        measurement_id = rng.choice(
            [rng.randrange(70), rng.randrange(70), 1000 + rng.randrange(10)]
        )
        rows += [
            (correction_id, measurement_id, change_type, *timestamps, *reading)
        ] * rng.choice([1, 1, 2])
    columns = {"correction_id": LONG, "measurement_id": LONG, "change_type": TEXT}
    return table(
        {
            **columns,
            "corrected_at": TIMESTAMP,
            "received_at": TIMESTAMP,
            **READING_COLUMNS,
        },
        rows,
    )


def _make_landing_records(rng: random.Random) -> pa.Table:
    label_variants = [None, "", "nan", "Setosa", "setosa ", "café", "café"]
    readings = [*EDGE_CASE_READINGS[:-3], *(_make_reading(rng) for _ in range(60))]
    records = [(*reading, FLOWERS.classes.get(reading[-1])) for reading in readings]
    records += [(*DEFAULT_READING, label) for label in label_variants] + [
        (5.0, 3.0, 1.5, 0.1, None, "nan")
    ]
    loads = [
        ("north", SEASON_START),
        *(("north", cutoff) for cutoff in CUTOFF_TIMES),
        ("North", CUTOFF_TIMES[0]),
    ]
    rows = [
        (*record, ingested_at, source, "1.0")
        for source, ingested_at in loads
        for record in rng.choices(records, k=90)
    ]
    lineage_columns = {
        "_ingestion_timestamp": TIMESTAMP,
        "_source": TEXT,
        "_source_version": TEXT,
    }
    return table({**READING_COLUMNS, "species": TEXT, **lineage_columns}, rows)


def _make_vectors(rng: random.Random) -> pa.Table:
    readings = [
        *EDGE_CASE_READINGS,
        *[DEFAULT_READING] * 10,
        *(_make_reading(rng) for _ in range(80)),
    ]
    samples = [(list(r[:4]), rng.choice([r[4], r[4], None, 9])) for r in readings]
    samples += [
        (None, 0),
        ([], 1),
        ([5.0, 3.0], 0),
        ([19.9, 0.01, 19.9, 0.01, 77.0], None),
    ]
    columns = {"sample_id": LONG, "features": pa.list_(DOUBLE), "target": LONG}
    return table(
        columns, [(sample_id, *sample) for sample_id, sample in enumerate(samples)]
    )


def _make_raw_lines(texts: Sequence[str]) -> pa.Table:
    lines = [
        (name, i, text)
        for name in ("a b.txt", "ä/%.txt")
        for i, text in enumerate(texts, 1)
    ]
    columns = {"line_id": LONG, "file_name": TEXT, "line_no": INT, "line_text": TEXT}
    return table(columns, [(line_id, *line) for line_id, line in enumerate(lines)])


def _make_sheets(rng: random.Random) -> pa.Table:
    entries = [(sheet_id, *[cell] * 5) for sheet_id, cell in enumerate(SHEET_CELLS)]
    entries += [
        (rng.randrange(100, 130), *rng.choices(SHEET_CELLS[:16], k=5))
        for _ in range(90)
    ]
    columns = {
        "entry_id": LONG,
        "sheet_id": LONG,
        **dict.fromkeys([*READING_COLUMNS, "remark"], TEXT),
    }
    return table(
        columns, [(entry_id, *entry, None) for entry_id, entry in enumerate(entries)]
    )


def _make_sites() -> pa.Table:
    rows = [
        (1, "Bank", "East"),
        (2, "Bank", None),
        (3, "Moor", "unknown"),
        (4, "Fen", "east"),
    ]
    columns = {"site_id": LONG, "site_name": TEXT, "region_name": TEXT, "habitat": TEXT}
    return table(columns, [(*row, None) for row in rows])


def _make_line_items(rng: random.Random) -> pa.Table:
    rows = [
        (
            round(rng.uniform(900, 90_000), 2),
            rng.choice([0.0, -0.0, 0.03, 0.07, None]),
            rng.choice([1.0, 7.0, 13.0]),
            rng.choice([0.0, 0.07]),
            rng.choice(["A", "A", "N", "a", None]),
        )
        for _ in range(120)
    ]
    rows += [*rows[:20], (1000.0, NAN, 3.0, 0.0, "R")]
    measures = dict.fromkeys(
        ["l_extendedprice", "l_discount", "l_quantity", "l_tax"], DOUBLE
    )
    return table({**measures, "l_returnflag": TEXT}, rows)


def _make_embeddings(rng: random.Random) -> pa.Table:
    vectors = [[rng.random(), 0.1, 1e4 + rng.random(), rng.random()] for _ in range(40)]
    vectors += [None, [], [0.5], [NAN, 0.1, 1e4], [0.5, None, INF, 0.25], vectors[0]]
    vectors += [
        [0.7, 0.1, 1e4, None, 1.0, 2.0],
        [0.7, 0.1, 1e4 + 1, 0.5, 2.0, None, None, 3.0],
    ]
    columns = {"vec_id": LONG, "embedding": pa.list_(pa.float32()), "label": INT}
    return table(
        columns,
        [(i, vector, rng.choice([None, 1])) for i, vector in enumerate(vectors)],
    )
