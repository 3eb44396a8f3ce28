"""Generate small input tables that cover edge cases.

All data is synthetic, including the PII and the malformed CSV and JSON.
"""

import random
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from terrace.housing import MEASURES
from tests.support import INF, NAN

LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
TEXT, TIME = pa.string(), pa.timestamp("us")
BLOCK_SCHEMA = {"id": LONG, **dict.fromkeys(MEASURES, DOUBLE)}
SCHEMAS = {
    "housing_blocks": BLOCK_SCHEMA,
    "housing_snapshot": BLOCK_SCHEMA,
    "housing_landing": dict(
        row_id=LONG, batch_id=LONG, landed_at=TIME, updated_at=TIME, **BLOCK_SCHEMA
    ),
    "housing_changes": dict(
        change_id=LONG,
        **BLOCK_SCHEMA,
        _change_type=TEXT,
        _commit_version=LONG,
        _commit_timestamp=TIME,
    ),
    "housing_revisions": dict(
        revision_id=LONG,
        id=LONG,
        **dict.fromkeys(
            ["latitude", "longitude", "median_house_value", "median_rent"], DOUBLE
        ),
        housing_median_age=DOUBLE,
        households=INT,
        population=DOUBLE,
        total_rooms=DOUBLE,
        remarks=TEXT,
    ),
    "housing_csv": dict(delivery_id=LONG, file_name=TEXT, line_no=LONG, line_text=TEXT),
    "housing_api": dict(page_id=LONG, fetched_at=TIME, http_status=INT, body=TEXT),
    "block_sites": dict(
        id=LONG,
        district_id=LONG,
        zoning=TEXT,
        area_km2=DOUBLE,
        amenities=pa.list_(TEXT),
    ),
    "block_contacts": dict(
        contact_id=LONG,
        id=LONG,
        **dict.fromkeys(
            ["contact_role", "contact_name", "email", "phone", "tax_number"], TEXT
        ),
        address=pa.struct(dict(street=TEXT, house_no=INT, postcode=TEXT)),
        notes=TEXT,
    ),
    "run_schedule": dict(run_id=LONG, started_at=TIME, batch_id=LONG),
}

START_TIME = datetime(2024, 3, 5)
IDS = (-(2**63), -5, 0, *range(1, 26), 2**63 - 1)
HOT_ID = 7
VALUES_BY_COLUMN = {
    "longitude": (-122.5, -119.0, -119.01, -114.0, 0.0, 181.0),
    "latitude": (32.5, 37.0, 37.01, 0.0),
    "housing_median_age": (-1.0, 17.9, 18.0, 29.0, 36.0, 37.0, 52.0),
}
DEFAULT_VALUES = (-3.0, -0.0, 0.0, 0.125, 12.0, 250.5, 1000.0, 500001.0)
CHANGE_TYPES = (
    *["insert", "delete"] * 2,
    *["update_preimage", "update_postimage"] * 4,
    "DELETE",
    None,
)

CSV_FILES = {
    (1, "a.csv"): [
        "id," + ",".join(MEASURES),
        "1,-120,37,10,100,20,50,18,3.5,200000",
        "1,-120,37,10,100,20,50,18,3.5,200000",
        '2, -119 ,"36.5", " 18 " ,1.5E+03,.5,5.,+7,1e-2,"37,5"',
        "",
        "   ",
        "\t",
        "id," + ",".join(MEASURES),
        "3,n/a,#ERR,NaN,Infinity,1d,0x10,1e,--1,null",
        "4.0,-118",
        "9223372036854775808,-118,1,29,1,1,1,1,1,1,surplus",
        ",,,,,,,,,",
    ],
    (1, "only header.csv"): ["id,population"],
    (2, "a.csv"): [
        ' "Population" , ID ,remarks',
        '70,1,"says ""no, thanks"", twice"',
        "80,+5,",
    ],
    (2, "_B+%.csv"): ["id,population", "5,90", "3000000000,1", "-6,2"],
    (2, "é.csv"): ["remarks,id,population", f'"{"long, " * 9000}",5,100'],
    (2, "ü" * 150 + "b.csv"): ["id,population", "11,2"],
    (2, "ü" * 150 + "a.csv"): [
        "id,population,,remarks",
        '11,1,x, padded ,"surplus"',
        '12,1,," "',
    ],
    (10, "blank header.csv"): ["", "7,1"],
    (10, "no id.csv"): ["longitude,median_house_value", "-121,5", "-121,5"],
}

API_BODIES = (
    '{"items":[{"id":1,"location":{"longitude":-120.25,"latitude":37},"population":1e3}]}',
    ' { "next" : "x" , "items" : [ {"id":1,"population":"many","households":true,"Id":9} ] } ',
    '{"items":[{"id":"2","longitude":5},{"id":2.5},{"id":9223372036854775808},null,7,[],{}]}',
    '{"items":[{"id":-9223372036854775808,"location":"none","total_rooms":[1],"population":-0.5}]}',
    '{"next":1,"next":2,"items":[{"id":2,"population":5,"x":1,"x":2},{"id":2.5,"households":"3"}]}',
    '{"x":1,"x":1,"items":[{"id":9223372036854775808,"location":{"latitude":-1e-2}},null,true]}',
    '{"x":1,"x":1}',
    '{"items":[]}',
    '{"items":{"id":3}}',
    '{"Items":[{"id":3}]}',
    '[{"items":[{"id":3}]}]',
    '{"items":[{"id":3}]} trailing',
    '{"items":[{"id":3}]},{"items":[]}',
    '{"items":[{"id":3}',
    "",
    None,
)


def write(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Append one Parquet file to each given table in ``data_dir``. Missing columns are null."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[name]))
        pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows per table with nulls, NaN, infinities, boundary values, duplicates and a hot key."""
    rng = random.Random(seed)
    blocks = [_make_block(rng, block_id) for block_id in rng.sample(IDS, 22)]
    revised_blocks = [
        _make_block(rng, block_id)
        for block_id in IDS
        if block_id not in [b["id"] for b in blocks[:15]]
    ]
    return {
        "housing_blocks": blocks,
        "housing_snapshot": blocks[:12] + revised_blocks,
        "housing_landing": _add_duplicates(
            rng, [_make_landing_row(rng, i, blocks) for i in range(90)]
        ),
        "housing_changes": _add_duplicates(
            rng, [_make_change(rng, i, blocks) for i in range(200)]
        ),
        "housing_revisions": [_make_revision(rng, i) for i in range(25)],
        "housing_csv": _make_csv_lines(rng),
        "housing_api": _make_api_pages(),
        "block_sites": [_make_site(rng, block_id) for block_id in rng.sample(IDS, 20)],
        "block_contacts": [_make_contact(rng, i) for i in range(30)],
        "run_schedule": [
            dict(
                run_id=run_id,
                started_at=START_TIME + timedelta(hours=hours),
                batch_id=batch_id,
            )
            for run_id, (hours, batch_id) in enumerate(
                [(-5, 0), (24, 2), (24, 2), (3, 1), (40, 9)]
            )
        ],
    }


def _make_block(rng: random.Random, block_id: int | None) -> dict:
    def sample_value(column: str) -> float | None:
        if rng.random() < 0.12:
            return rng.choice([None, None, None, NAN, NAN, INF, -INF])
        return rng.choice(VALUES_BY_COLUMN.get(column, DEFAULT_VALUES))

    return {"id": block_id, **{column: sample_value(column) for column in MEASURES}}


def _random_id(rng: random.Random, nullable: bool = True) -> int | None:
    if nullable and rng.random() < 0.1:
        return None
    return HOT_ID if rng.random() < 0.3 else rng.choice(IDS)


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 4)
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _make_landing_row(rng: random.Random, row_id: int, blocks: list[dict]) -> dict:
    block = (
        rng.choice(blocks) if rng.random() < 0.2 else _make_block(rng, _random_id(rng))
    )
    timestamps = [
        None,
        *(START_TIME + timedelta(hours=hours) for hours in (-200, -24, 0, 0.5, 1, 24)),
    ]
    batch_id = rng.choice([1, 2, 5])
    updated_at = rng.choice(timestamps)
    return dict(
        block,
        row_id=row_id,
        batch_id=batch_id,
        landed_at=START_TIME,
        updated_at=updated_at,
    )


def _make_change(rng: random.Random, change_id: int, blocks: list[dict]) -> dict:
    block = (
        rng.choice(blocks)
        if rng.random() < 0.3
        else _make_block(rng, _random_id(rng, False))
    )
    # Commit timestamps are out of order: version 4 is dated the day before version 3.
    version, hours = rng.choice([(1, 2), (2, 24), (3, 50), (4, 30)])
    return dict(
        block,
        change_id=change_id,
        _change_type=rng.choice(CHANGE_TYPES),
        _commit_version=version,
        _commit_timestamp=START_TIME + timedelta(hours=hours),
    )


def _make_revision(rng: random.Random, revision_id: int) -> dict:
    return dict(
        _make_block(rng, _random_id(rng)),
        revision_id=revision_id,
        households=rng.choice([None, 0, 2**31 - 1]),
        median_rent=rng.choice([None, NAN, 900.0]),
        remarks=rng.choice([None, "", " größer\n", "x" * 5000]),
    )


def _make_csv_lines(rng: random.Random) -> list[dict]:
    rows = [
        dict(
            delivery_id=delivery_id,
            file_name=file_name,
            line_no=3 + 40_000 * i,
            line_text=line,
        )
        for (delivery_id, file_name), lines in CSV_FILES.items()
        for i, line in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _make_api_pages() -> list[dict]:
    responses = [
        *((200, body) for body in API_BODIES),
        (500, API_BODIES[0]),
        (None, API_BODIES[0]),
    ]
    return [
        dict(page_id=page_id, fetched_at=START_TIME, http_status=status, body=body)
        for page_id, (status, body) in enumerate(responses)
    ]


def _make_site(rng: random.Random, block_id: int) -> dict:
    return dict(
        id=block_id,
        district_id=rng.choice([None, 1, 1, 2, 3]),
        zoning=rng.choice([None, "", " Rural "]),
        area_km2=rng.choice([None, 0.5]),
        amenities=rng.choice([None, [], ["park", None, "park"]]),
    )


def _make_contact(rng: random.Random, contact_id: int) -> dict:
    return dict(
        contact_id=contact_id,
        id=_random_id(rng),
        contact_role=rng.choice([None, "owner", "manager"]),
        contact_name="Made Up",
        email=rng.choice(
            [None, "", "a@example.org", " A@EXAMPLE.ORG", "é@example.org"]
        ),
        phone="555-0100",
        tax_number=rng.choice([None, "000-00-0000"]),
        address=rng.choice(
            [None, dict(street="No Such Street", house_no=1, postcode=None)]
        ),
        notes=rng.choice([None, "note " * 9000]),
    )
