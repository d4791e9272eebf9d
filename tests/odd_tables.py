"""Build directories of input tables containing edge-case rows. All rows in this module are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from plantlake.schemas import INPUT_SCHEMAS, PLANT_SCHEMA, READING_COLUMNS
from plantlake.sources.inputs import get_input_path
from tests.support import BAD_VALUE, Reading, at, generate_messy_readings

_HEADER = ",".join(READING_COLUMNS)

_HISTORY = [
    *generate_messy_readings(150, seed=1),
    Reading(-1, at(1), device_id="7G007TTTTT", reading_1=BAD_VALUE),
    Reading(-2, at(2), device_id="7G007TTTTT", status="CORRUPTED"),
    Reading(-3, at(5), device_id="only once", reading_2=BAD_VALUE),
    Reading(-4, at(5), "", "", ""),
    Reading(-5, at(5), "it's", "Zürich=\\${x}", "😀 ~"),
    Reading(-6, at(5), device_id=" d1", status="Ａ"),
    Reading(-7, None, None, None, None, None, None, None),
    Reading(2**63 - 1, at(7)),
    Reading(-(2**63), at(7)),
]

_BACKFILL = [
    *generate_messy_readings(60, seed=2, first_id=120),
    *generate_messy_readings(60, seed=2, first_id=120)[:20],
    *generate_messy_readings(10, seed=3, first_id=145),
    Reading(-3, None, None, None, None, None, None, None),
    Reading(-8, reading_1=None),
    Reading(-8, reading_1=0.0),
]

_FEED = [
    (*row, batch_no)
    for batch_no, seed in [(1, 4), (1, 4), (5, 5), (8, 6)]
    for row in generate_messy_readings(60, seed, first_id=90 + 5 * batch_no)
]

# Synthetic CSV files that are deliberately malformed.
_SENSOR_FILES = {
    "odd name+50%/é=1.csv": [
        _HEADER,
        '1,2025-03-15 01:02:03,"RECTIFIER, old",hot,NOMINAL,1e2,.5,7.',
        '2,2025-02-30 00:00:00,,"say ""hi""",FAULT ,NaN,"1,5",12d',
        "9223372036854775808,2025-03-15,x,hot,NOMINAL,1,2,3",
        "1.0,2025-03-15T01:02:03,x,D1,NOMINAL,Infinity,0x10,+3",
        "3,2025-03-15 24:00:00,x,D1,NOMINAL,1,2,3",
        "4,2025-03-15 01:02:03.123456,x,unlisted,NOMINAL,1,2,3,extra",
        "5",
        ",,,,,,,",
        "",
        "   ",
        None,
        _HEADER,
    ],
    "_header_only.csv": [_HEADER],
    ".blank_header.csv": ["", "6,2025-03-15 01:02:03,x,hot,NOMINAL,1,2,3"],
}

_PLANT_FILES = {
    "more.csv": [
        ",".join(PLANT_SCHEMA.names),
        '1,hot,"Gas, peaker",2024-01-01,',
        "one,hot",
        "2,D1,Água,a,b,c",
        "",
    ],
}

_PLANTS = [
    (1, "hot", "GAS", "2025-03-01", "2025-03-03"),
    (1, "hot", "GAS", "2025-03-01", "2025-03-03"),
    (None, "hot", None, "2025-03-01", "soon"),
    (2, "D1", "WIND", "2025-3-1", None),
    (1, "D1", None, "2025-02-30", "9999-12-31"),
    (3, "D2", "WIND", "2025-03-04", None),
    (4, "", "", "", ""),
    (5, None, "SOLAR", None, None),
]

_RUNS = [
    (
        f"run {run_no}",
        experiment,
        "manual",
        "FINISHED",
        at(minute),
        "ridge",
        None,
        score,
        score,
    )
    for run_no, (experiment, minute, score) in enumerate(
        [
            (-1, 0, 1.0),
            (-1, 1, 1.0),
            (-1, 1, 1.0),
            (-1, 2, 0.5),
            (-1, 3, None),
            (-2, 0, None),
            (-3, 0, 0.0),
        ]
    )
]


def _to_line_rows(files: dict[str, list[str | None]]) -> list[tuple]:
    return [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


_EDGE_CASE_ROWS = {
    "historical_readings": _HISTORY,
    "backfill_readings": _BACKFILL,
    "current_readings": _FEED,
    "upgraded_readings": [(*Reading(1), None, 0.1)] * 2,
    "dim_plant": _PLANTS,
    "sensor_csv_lines": _to_line_rows(_SENSOR_FILES),
    "plant_csv_lines": _to_line_rows(_PLANT_FILES),
    "model_runs": _RUNS,
}


def _generate_fleet_readings(
    count: int, first_id: int, first_minute: int, drift: float = 1.0
) -> list[Reading]:
    """Generate 20 readings per minute, a few arriving late. Status depends on temperature and pre-drift voltage."""
    rng, rows = random.Random(first_id), []
    for i in range(count):
        device_no = rng.choice([0, rng.randrange(12)])
        voltage = rng.uniform(180, 260)
        temperature = rng.uniform(20, 100)
        voltage_status = (
            "STANDBY" if voltage < 200 else "OVERLOAD" if voltage > 240 else "NOMINAL"
        )
        rows.append(
            Reading(
                first_id + i,
                at(first_minute + i // 10 / 2 - rng.choices([0, 30], [19, 1])[0]),
                rng.choices(
                    [("RECTIFIER", "TRANSFORMER")[device_no % 2], None], [19, 1]
                )[0],
                f"D{device_no}" if device_no else "hot",
                "FAULT" if temperature > 92 else voltage_status,
                *(
                    drift * voltage,
                    rng.choices([rng.random(), BAD_VALUE, None], [48, 1, 1])[0],
                    temperature,
                ),
            )
        )
    return rows


_FLEET = {
    "historical_readings": [
        *_generate_fleet_readings(2400, first_id=10_000, first_minute=0),
        *(
            Reading(20_000 + minute, at(minute), "new type", "new device", "NEW")
            for minute in (200, 210)
        ),
    ],
    "current_readings": [
        (*row, batch_no)
        for batch_no, drift in [(2, 1.0), (3, 0.98), (4, 0.7)]
        for row in _generate_fleet_readings(
            400,
            first_id=100_000 * batch_no,
            first_minute=20 + 20 * batch_no,
            drift=drift,
        )
    ],
    "model_versions": [
        (version, None, stage, at(version))
        for version, stage in enumerate(
            ["Archived", "Production", "Production", "Staging"], start=1
        )
    ],
    "model_weights": [
        (2, "NOMINAL", "intercept", 1.0),
        (3, "NOMINAL", "device_id=hot", 0.5),
        (3, "STANDBY", "intercept", 200.0),
        (3, "STANDBY", "reading_1", -1.0),
        (3, "OVERLOAD", "intercept", -240.0),
        (3, "OVERLOAD", "reading_1", 1.0),
    ],
}


def make_input_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(INPUT_SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_edge_case_tables(output_dir: Path, source_dir: str | None = None) -> str:
    """Write the ``source_dir`` tables (or a small synthetic fleet) to ``output_dir`` with edge-case rows appended."""
    for name in INPUT_SCHEMAS:
        edge_cases = make_input_table(name, _EDGE_CASE_ROWS.get(name, []))
        base_table = (
            pq.read_table(get_input_path(source_dir, name))
            if source_dir
            else make_input_table(name, _FLEET.get(name, []))
        )
        pq.write_table(
            pa.concat_tables([base_table.cast(edge_cases.schema), edge_cases]),
            get_input_path(str(output_dir), name),
        )
    return str(output_dir)
