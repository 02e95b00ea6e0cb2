"""Generate a small extract of mostly edge-case rows. All values are synthetic, including the malformed strings.

It covers nulls in every nullable column, duplicates, ties, timestamps on day and month boundaries, epochs in the
wrong unit, cyclic parent references, and skew: one job, site, host, owner and file each hold a third of their rows.
"""

import random
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

LONG = pa.int64()
INT = pa.int32()
TEXT = pa.string()
DOUBLE = pa.float64()
TIME = pa.timestamp("us")
NAN, INFINITY = float("nan"), float("inf")
HOT_JOB, JOBS = 7, 150

JOB_RECORD_SCHEMA = {
    "job_id": LONG,
    "parent_job_id": LONG,
    "owner_id": LONG,
    "status": TEXT,
    "priority": TEXT,
    "cost": DOUBLE,
    "job_submit_timestamp": LONG,
    "last_update_timestamp": LONG,
}
TRACE_SCHEMA = {
    "trace_id": LONG,
    "job_id": LONG,
    "site": TEXT,
    "host": TEXT,
    "status": TEXT,
    "cores": INT,
    "cpu_time": DOUBLE,
    "wall_time": INT,
    "max_rss_mb": INT,
    "props": TEXT,
    "startedtimestamp": LONG,
    "finaltimestamp": LONG,
    "received_at": TIME,
}
DESCRIPTION_SCHEMA = {
    "job_id": LONG,
    "jdl": TEXT,
    "site": TEXT,
    "input_bytes": LONG,
    "executable": TEXT,
    "packages": pa.list_(TEXT),
    "input_files": pa.list_(TEXT),
    "requirements": pa.struct({"cores": INT, "memory_mb": INT, "ttl_s": INT}),
}

# Midnight UTC on 1 February, a day when daylight saving time starts, and the first of each month from September to January.
MIDNIGHT_EPOCHS = [
    1706745600,
    1710028800,
    1725148800,
    1727740800,
    1730419200,
    1733011200,
    1735689600,
]
SITES = ["ALFA", "ALFA", "ALFA", "BETA", "alfa", " BETA ", "\U0001f600", "\uff5e", None]
PROPS = [
    None,
    "",
    "null",
    "{}",
    '[{"error":"in a list"}]',
    '{"error":"cut off',
    '{"error":"one"}{"error":"two"}',
    '{"error":"then text"} x',
    "{'error':'single quotes'}",
    ' {"exit_code":0,"queue":"short","io":{"read_mb":12,"write_mb":3}}\n',
    '{"exit_code":"1","queue":7,"io":[1],"error":{"text":"nested"}}',
    '{"exit_code":1.0,"io":{"read_mb":1e3,"write_mb":-5},"error":null}',
    '{"exit_code":9223372036854775808,"io":{"read_mb":9223372036854775807},"Error":"other case"}',
    '{"error":"step 12 of 345 failed\\n  at line 6","flags":["a",{"error":"deeper"}]}',
    '{"error":"step 7 of 8 failed"}',
    '{"\\u0065rror":"caf\\u00e9 \\"\u0663\\"\\t5\\r\\nrest"}',
    '{"error":""}',
]
JDL_LINES = [
    'JobTag = "amber";',
    '\tJOBTAG\t=  "amber" ;\r',
    'Arguments = "--cut=a,b \\"c\\"";',
    'Quote = ";',
    'Empty = "";',
    "Notify = ;",
    "Two = 1; Three = 2;",
    "Wide = \u00e9\u2028\U0001f600\rx\u00a0;",
    "# Comment = 1;",
    "9lives = 1;",
    "Na\u00efve = 1;",
    "Open = 1",
    "= 1;",
    "",
]


def write_edge_case_extract(folder: Path, seed: int = 1) -> str:
    generator = _ExtractGenerator(folder, random.Random(seed))
    generator.write_datasets()
    generator.write_change_feed()
    generator.write_registers()
    generator.write_store_inventory()
    return str(folder)


def _epoch_to_datetime(epoch_ms: int, micros: int = 0) -> datetime:
    return datetime(1970, 1, 1) + timedelta(milliseconds=epoch_ms, microseconds=micros)


class _ExtractGenerator:
    def __init__(self, folder: Path, rng: random.Random):
        self.folder = folder
        self.chance = rng

    def write_datasets(self) -> None:
        self.write_dumps(
            "job_trace",
            TRACE_SCHEMA,
            self.trace,
            900,
            ["trace_a", "trace_b", "trace_c"],
        )
        self.write_dumps(
            "job_info",
            JOB_RECORD_SCHEMA,
            self.record,
            300,
            ["Jobs", "jobs 1", "jobs=2", "jobs[3]"],
        )
        self.write_dumps(
            "mon_jdls_parsed",
            DESCRIPTION_SCHEMA,
            self.description,
            200,
            ["jdl", "jdl_2", "jdl_3"],
        )

        evolved_schema = {
            name: TRACE_SCHEMA[name]
            for name in reversed(TRACE_SCHEMA)
            if name != "max_rss_mb"
        } | {"cores": LONG, "gpus": INT}
        self.write(
            "job_trace_next",
            evolved_schema,
            [self.trace() | {"gpus": self.one(0, 2, None)} for _ in range(40)],
        )

        legacy_columns = [
            "jobid",
            "masterjob",
            "userid",
            "jobstate",
            "prio",
            "price",
            "submitted",
            "updated",
        ]
        legacy_schema = dict(
            zip(legacy_columns, JOB_RECORD_SCHEMA.values(), strict=True)
        ) | {"userid": TEXT, "submitted": TEXT, "updated": INT}
        epochs = ["-0.5", "+1706745600", " 1706745599.9 ", "1.7E9"]
        epochs += [None, "", "x", "NaN", "1e300", "1700000000d", "2024-01-05"]
        self.write(
            "job_info_legacy",
            legacy_schema,
            [{"jobid": 1, "userid": "007", "submitted": epoch} for epoch in epochs],
        )

    def write_change_feed(self) -> None:
        changes = []
        for change_id in range(300):
            op = self.one("insert", "update", "update", "delete", "DELETE")
            record = ({} if op == "delete" else self.record()) | {
                "job_id": self.job() + self.one(0, 0, 100)
            }
            changes.append(
                record
                | {
                    "change_id": change_id,
                    "op": op,
                    "changed_at": _epoch_to_datetime(self.instant()),
                }
            )
        schema = {"change_id": LONG, "op": TEXT, "changed_at": TIME} | JOB_RECORD_SCHEMA
        self.write("job_changes", schema, self.with_copies(changes))

    def write_registers(self) -> None:
        sites = [
            ("ALFA", "north", 0),
            ("BETA", None, 1),
            ("\uff5e", "north", None),
            ("IDLE", "south", 3),
        ]
        self.write(
            "grid_sites", {"site": TEXT, "grid_region": TEXT, "tier": INT}, sites
        )

        outages, ratings = [], []
        for row_id in range(40):
            site, start = self.one("ALFA", "BETA", "IDLE"), _epoch_to_datetime(
                self.instant(), self.one(0, 0, 1, -1)
            )
            end = self.one(
                None, *(start + timedelta(hours=hours) for hours in (-1, 0, 1, 24, 900))
            )
            outages.append((row_id, site, start, end, None))
            ratings.append(
                (
                    row_id,
                    site,
                    self.one(start, _epoch_to_datetime(MIDNIGHT_EPOCHS[2] * 1000)),
                    self.one(None, 0, 90, 120),
                )
            )
        outages.append(
            (40, "BETA", datetime(1900, 1, 1), datetime(9999, 1, 1), "always")
        )
        schema = {
            "downtime_id": LONG,
            "site": TEXT,
            "starts_at": TIME,
            "ends_at": TIME,
            "reason": TEXT,
        }
        self.write("site_downtimes", schema, outages)
        self.write(
            "site_ratings",
            {"rating_id": LONG, "site": TEXT, "valid_from": TIME, "core_score": INT},
            ratings,
        )

    def write_store_inventory(self) -> None:
        encoded_to_decoded = {
            "b/a%20b+c/": "b/a b+c/",
            "b/r%c3%A9/": "b/r\u00e9/",
            "b/50%25%2520/": "b/50%%20/",
            "b/50% a%20/": "b/50% a%20/",
            "b/%FF/": "b/%FF/",
            "b/_log/": "b/_log/",
            "b/.tmp/": "b/.tmp/",
            "b/x://y/": "b/x://y/",
            "": "",
        }
        cutoff = datetime(2025, 2, 22)
        timestamps = [
            cutoff + timedelta(microseconds=micros) for micros in (-(10**12), -1, 0, 1)
        ]
        table_files, listing = set(), []
        for file_id in range(150):
            encoded, decoded = self.one(*encoded_to_decoded.items())
            for _ in range(self.one(0, 1, 1, 3)):
                uri = f"{self.one('s3://', 's3a://')}{encoded}{file_id}"
                size = self.one(0, 5, 2**29, 2**29 + 1)
                table_files.add(
                    (
                        uri,
                        self.one("trace", "jobs"),
                        size,
                        timestamps[0],
                        self.one(None, None, *timestamps),
                    )
                )
            if self.one(True, True, False):
                listing.append(
                    (
                        f"{decoded}{file_id}",
                        self.one(0, 5, 2**29),
                        self.one(*timestamps),
                    )
                )
        schema = {
            "file_uri": TEXT,
            "table_name": TEXT,
            "size_bytes": LONG,
            "added_at": TIME,
            "removed_at": TIME,
        }
        self.write("table_files", schema, sorted(table_files, key=repr))
        self.write(
            "store_listing",
            {"object_path": TEXT, "size_bytes": LONG, "modified_at": TIME},
            listing,
        )

    def trace(self) -> dict[str, Any]:
        end = self.instant()
        start = end - self.one(
            -1, 0, 1, 1_800_000, 3_600_000, 86_400_000, 20 * 86_400_000
        )
        return {
            "trace_id": self.chance.randrange(700),
            "job_id": self.mostly(self.job(), None, 999),
            "site": self.one(*SITES),
            "host": self.one("hot", "hot", "Hot", "", "cold", None),
            "status": self.one(
                "DONE", "DONE", "DONE", "done", "ERROR_RUN", "KILLED", "KILLED", None
            ),
            "cores": self.mostly(self.one(1, 2, 8), 0, None),
            "cpu_time": self.mostly(
                self.chance.uniform(0, 5_000), -1.0, 0.0, NAN, INFINITY, None
            ),
            "wall_time": self.mostly(self.one(60, 600, 6_000), -1, 0, 2**31 - 1, None),
            "max_rss_mb": self.mostly(self.one(100, 1_000, 4_000), -1, None),
            "props": self.one(*PROPS),
            "startedtimestamp": self.mostly(start, 0, None),
            "finaltimestamp": self.mostly(
                end, 0, -1, 2**63 - 1, -(2**63), end // 1000, end * 1000, None
            ),
            "received_at": self.mostly(
                _epoch_to_datetime(
                    end + self.one(9_000_000, 86_400_000), self.one(0, 1)
                ),
                None,
            ),
        }

    def record(self) -> dict[str, Any]:
        job_id = self.job()
        submitted_at = self.instant() // 1000 + self.one(0, 0, 1, -86_400)
        return {
            "job_id": job_id,
            "parent_job_id": self.mostly(
                self.one(job_id - 1, job_id - 1, job_id - 1, 100),
                None,
                job_id,
                job_id + 2,
                999,
            ),
            "owner_id": self.one(1, 1, 2, 3, 4, None),
            "status": self.one("DONE", "FAILED", "KILLED", "killed", None),
            "priority": self.one("low", "high", None),
            "cost": self.one(0.1, 2.5, NAN, None),
            "job_submit_timestamp": self.mostly(
                submitted_at, 0, submitted_at * 1000 + 999, submitted_at * 10**6, None
            ),
            "last_update_timestamp": self.one(1, 2, None),
        }

    def description(self) -> dict[str, Any]:
        job_id = self.job()
        packages = ["a::1", "a::2", "A::1", "a", "a::", "::1", "a::1::x", "a:::1", None]
        return {
            "job_id": job_id,
            "jdl": self.mostly(
                "\n".join(self.chance.choices(JDL_LINES, k=4)), None, "", "NULL", "\\N"
            ),
            "site": self.one(*SITES),
            "input_bytes": self.one(0, 10**9, 2**63 - 1, None),
            "executable": self.one("/bin/a", "/bin/b", "", None),
            "packages": self.mostly(self.chance.choices(packages, k=3), [], None),
            "input_files": self.one(
                [f"/{job_id}", f"/{job_id + 1}"], ["/hot", "/hot", None], [""], [], None
            ),
            "requirements": self.mostly(
                {
                    "cores": 1,
                    "memory_mb": self.one(0, 1_000, 2_000),
                    "ttl_s": self.one(600, 900, None),
                },
                {},
                None,
            ),
        }

    def job(self) -> int:
        return self.one(HOT_JOB, *self.chance.sample(range(JOBS), 2))

    def instant(self) -> int:
        return (
            self.one(*MIDNIGHT_EPOCHS) * 1000
            + self.chance.randint(-4, 4) * 1_800_000
            + self.one(0, 0, -1, 1)
        )

    def one(self, *values: Any) -> Any:
        return self.chance.choice(values)

    def mostly(self, typical_value: Any, *edge_cases: Any) -> Any:
        return typical_value if self.chance.random() < 0.8 else self.one(*edge_cases)

    def with_copies(self, rows: list) -> list:
        rows = rows + self.chance.choices(rows, k=len(rows) // 3)
        self.chance.shuffle(rows)
        return rows

    def write_dumps(
        self,
        name: str,
        schema: dict,
        row_factory: Callable[[], dict],
        num_rows: int,
        folders: list[str],
    ) -> None:
        rows = self.with_copies([row_factory() for _ in range(num_rows)])
        self.write(
            name,
            schema | {"folder": TEXT},
            [row | {"folder": self.one(*folders)} for row in rows],
        )

    def write(self, name: str, schema: dict, rows: list) -> None:
        records = [
            row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)),
            self.folder / f"{name}.parquet",
        )
