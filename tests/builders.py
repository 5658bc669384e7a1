"""Builders for small test inputs. All values are synthetic."""

import csv
import io
import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from milepost.schemas.crashes import CRASH_FIELDS
from milepost.schemas.fields import TEXT
from milepost.schemas.snapshots import SNAPSHOT_SCHEMA
from milepost.schemas.waybills import WAYBILL_FIELDS
from milepost.sources.lines import LINE_SCHEMA

ABSENT = object()

# 8 June 2017, 12:00:00.5 UTC.
NOON_MILLIS = 1496923200500
JULY_10 = datetime(2017, 7, 10, 12, tzinfo=timezone.utc)
JULY_10_MILLIS = int(JULY_10.timestamp()) * 1000

LEG_SCHEMA = (
    "railroad string, orig_splc_or_rule260 string, dest_splc_or_rule260 string, "
    "freq bigint, wb_median_miles double, flow_dist_miles double"
)


def alert_line(x=-85.5, y=40.2, **overrides) -> str:
    """Build a JSON alert line whose last key is ``pubMillis``. Pass ``ABSENT`` to omit a key."""
    millis = overrides.pop("pubMillis", NOON_MILLIS)
    alert = {
        "uuid": "u1",
        "city": "Eastwick",
        "street": "I-69",
        "type": "ACCIDENT",
        "subtype": "ACCIDENT_MAJOR",
        "reportRating": 3,
        "reliability": 7,
        "roadType": 3,
        "magvar": 90,
        "location": {"x": x, "y": y},
        **overrides,
        "pubMillis": millis,
    }
    payload = {key: value for key, value in alert.items() if value is not ABSENT}
    return json.dumps(payload, separators=(",", ":"), ensure_ascii=False)


def crash_line(**values) -> str:
    defaults = {
        "year": 2015,
        "latitude": "40.2",
        "longitud": "-85.5",
        "tway_id": "I-69",
    }
    return ",".join(
        str({**defaults, **values}.get(field.name, 1)) for field in CRASH_FIELDS
    )


CRASH_HEADER = ",".join(field.name.upper() for field in CRASH_FIELDS)


def waybill_line(**values) -> str:
    """Build a 900-byte fixed-width record. Numbers are padded with zeros, text with spaces."""
    record = b""
    for field in WAYBILL_FIELDS:
        default = ("A" if field.type == TEXT else 0) if field.required else ""
        value = values.get(field.name, default)
        text = value if isinstance(value, str) else str(value).zfill(field.width)
        assert len(text.encode()) <= field.width, field.name
        record += text.encode().ljust(field.width)
    return record.decode()


def track_table(*links: tuple) -> pa.Table:
    """Build links from ``(from_point, to_point, miles, owner, trackage_rights)``, IDs from 1."""
    string_type = pa.string()
    schema = pa.schema(
        {
            "link_id": pa.int64(),
            "from_point": string_type,
            "to_point": string_type,
            "miles": pa.float64(),
        }
        | {"owner": string_type, "trackage_rights": pa.list_(string_type)}
    )
    link_rows = [
        dict(zip(schema.names, (n, *link))) for n, link in enumerate(links, start=1)
    ]
    return pa.Table.from_pylist(link_rows, schema)


def listed(uuid="u1", x=-85.5, y=40.2, **fields) -> dict:
    """Build an entry for a snapshot's ``alerts`` array."""
    defaults = {
        "city": "Eastwick",
        "street": "I-69",
        "type": "ACCIDENT",
        "reliability": 7,
    }
    location_and_time = {"location": {"x": x, "y": y}, "pub_millis": JULY_10_MILLIS}
    return {"uuid": uuid, **defaults, **location_and_time, **fields}


def snapshot(snapshot_id, alerts=(), region="MA", minute=0.0, delay=1.0) -> dict:
    """Build a snapshot taken ``minute`` minutes past ``JULY_10``, landing ``delay`` minutes later."""
    captured_at = JULY_10 + timedelta(minutes=minute)
    return {
        "snapshot_id": snapshot_id,
        "region_code": region,
        "captured_at": captured_at,
        "landed_at": captured_at + timedelta(minutes=delay),
        "alerts": None if alerts is None else list(alerts),
    }


def snapshot_table(snapshots) -> pa.Table:
    return pa.Table.from_pylist(list(snapshots), to_arrow_schema(SNAPSHOT_SCHEMA))


def snapshots_df(spark, *snapshots):
    return spark.createDataFrame(snapshot_table(snapshots), SNAPSHOT_SCHEMA)


def line_rows(files: dict[str, list[str]]) -> list[tuple]:
    rows = [(path, 0, None) for path, lines in files.items() if not lines]
    return rows + [
        (path, *row) for path, lines in files.items() for row in enumerate(lines, 1)
    ]


def line_table(rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        {"file_path": pa.string(), "line_no": pa.int64(), "line": pa.string()}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def lines_df(spark, files: dict[str, list[str]] | list[str]):
    rows = line_rows(files if isinstance(files, dict) else {"a": files})
    return spark.createDataFrame(line_table(rows), LINE_SCHEMA)


def write_files(folder: Path, files: dict[str, list[str]], line_end: str = "\n") -> str:
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes("".join(line + line_end for line in lines).encode())
    return str(folder)


def append_parquet_file(table_folder: Path, rows: pa.Table) -> str:
    """Add a Parquet file to a table's directory to simulate new data arriving."""
    table_folder.mkdir(exist_ok=True)
    pq.write_table(
        rows, table_folder / f"part-{len(list(table_folder.iterdir()))}.parquet"
    )
    return str(table_folder)


def read_part_files(folder: Path) -> list[str]:
    """Return the contents of an export's part files, sorted by file name."""
    return [part.read_bytes().decode() for part in sorted(Path(folder).glob("part-*"))]


def records(folder: Path, separator: str = ",") -> list[dict]:
    """Read the records of a delimited export without Spark."""
    buffers = [io.StringIO(text, newline="") for text in read_part_files(folder)]
    return [
        record
        for buffer in buffers
        for record in csv.DictReader(buffer, delimiter=separator)
    ]


def rows(df, *columns) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    collected = [
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def column(df, name) -> list:
    return [value for (value,) in rows(df, name)]
