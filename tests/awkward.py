"""Generate small synthetic datasets covering the edge cases that each schema allows.

Values have low cardinality, so ties, duplicates, nulls and cycles are common.
"""

import json
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from landfall.datasets import SCHEMAS
from landfall.schemas import as_struct
from tests.helpers import utc

FOLDERS = [
    *(f"2024/11/{day}" for day in (20, 22, 23, 23, 24, 25, 26, 29)),
    *(
        "2024/12/01",
        "2024/12/02",
        "2024/12/2",
        "2024/11/2",
        "2024/11/31",
        "2024/11/23/24",
    ),
    *(
        "2024/11/23/05",
        "2024/11/24/4",
        "2024/11/24/05",
        "2024/11/24/09",
        "2024/11/25/extra",
    ),
    *(
        "eu/2024/11/25",
        "k=v/2024/11/26",
        "2024/11/26/k=v",
        "2024/11/25/old/2023/01/01",
        "manual",
    ),
]
PERIODS = [
    *FOLDERS[:20],
    "2024/11",
    "2024",
    "eu",
    "",
    "2024/11/23/",
    "2024-11-23",
    None,
]
ADDRESSES = [
    *(
        "192.0.2.1",
        "192.0.2.1",
        "192.0.2.77",
        "192.0.2.200",
        "198.51.100.7",
        "255.255.255.255",
    ),
    *("0.0.0.0", " 192.0.2.1", "192.0.2.01", "192.0.2.256", "2001:DB8::1", "", None),
]
PREFIX_LENGTHS = ["", "/1", "/24", "/25", "/32", "/33", "/"]
HOSTS = ["a.test", "A.TEST", " a.test ", "b.test", "É.test", "é.test", "", None]
TIMESTAMP_STRINGS = [
    *(
        f"2024-11-{day}T0{hour}:00:00Z"
        for day in (20, 21, 22, 24, 25)
        for hour in (0, 1, 2)
    ),
    *(
        "2024-11-21",
        " 2024-11-21 01:00:00 ",
        "2024-11-22T01:00:00.25+02:00",
        "2024-11-31",
    ),
    *("2024-11-21 24:00:00", "21/11/2024", "", None),
]
EPOCHS = [
    *("1732060800", " 1732060800", "1732060800.9", "86400", "0", "-5"),
    *("1732060800000", "", None),
]
VULNERABILITIES = ["V-1", "V-1", "V-2", "V-3", "v-1", "", None]


class EdgeCaseGenerator:
    def __init__(self, seed: int | None):
        self.random = Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def some(self, factory: Callable, max_size: int = 3) -> list | None:
        return self.maybe([factory() for _ in range(self.random.randint(0, max_size))])

    def maybe(self, value):
        return None if self.random.random() < 0.1 else value

    def sparse(self, **fields) -> dict:
        return {
            name: value for name, value in fields.items() if self.random.random() > 0.1
        }

    def instant(self) -> datetime:
        return utc("2024-11-22") + timedelta(
            days=self.pick(0, 0, 1, 2, 4, 9, 10),
            hours=self.pick(0, 0, 1, 23),
            microseconds=self.pick(0, 0, 1, 1_500_000),
        )

    def paths(self, feed: str, suffixes: list[str], count: int) -> list[str]:
        names = [
            "a",
            "a",
            "b",
            "c",
            "d [1]",
            "e+{x}",
            "f%20g",
            "ü, v",
            "_tmp",
            ".hidden",
        ]
        sampled_paths = (
            f"{self.pick(*[feed] * 9, f'{feed}_other')}/{self.pick(*FOLDERS)}/"
            f"{self.pick(*names)}.{self.pick(*suffixes * 6, suffixes[0].upper(), 'tmp')}"
            for _ in range(count)
        )
        return sorted(set(sampled_paths))

    def scan_records(self) -> list[dict]:
        paths = self.paths("scanner", ["json", "ndjson", "json.gz"], 50)
        web_values = [
            {"path": "/", "user_agent": None},
            {"path": None, "user_agent": None},
            None,
        ]
        rows = [
            {
                "file_path": self.pick(*paths),
                "ip": self.pick(*ADDRESSES),
                "seen_at": self.maybe(self.instant()),
                "classification": self.pick(
                    "benign", "malicious", "Malicious", "", None
                ),
                "actor": self.pick("2024", None),
                "packets": self.pick(0, 1, -3, 900, None),
                "tags": self.some(lambda: self.pick("sweep", "", None)),
                "cve": self.some(lambda: self.pick(*VULNERABILITIES, "V-unknown")),
                "metadata": self.pick({"asn": 1, "country": ""}, {}, None),
                "raw_data": self.maybe(
                    {
                        "ports": self.some(lambda: self.pick(22, 23, 80, 50_000, None)),
                        "temporal_data": self.pick("daily", '{"peak":1}', None),
                        "web": self.pick(*web_values),
                    }
                ),
            }
            for _ in range(150)
        ]
        return rows + self.random.choices(rows[:5], k=40)

    def sinkhole_hits(self) -> list[dict]:
        paths = self.paths("sinkhole", ["parquet", "avro"], 50)
        rows = [
            {
                "hit_id": self.pick(1, 2, 3, None),
                "hit_at": self.maybe(self.instant()),
                "src_ip": self.pick(*ADDRESSES),
                "src_port": self.pick(1, None),
                "hostname": self.pick(*HOSTS),
                "family": self.pick("worm", "unknown", "", None),
                "bytes_in": self.pick(0, 2**40, None),
                "confidence": self.pick(Decimal("0.10"), Decimal("-999.99"), None),
                "seized_on": self.pick(date(1969, 12, 31), None),
                "flags": self.some(lambda: self.pick("tls", None)),
                "sensor": self.pick({"name": "n", "site": "s"}, {}, None),
            }
            for _ in range(120)
        ]
        return [
            {"file_path": self.pick(*paths), **row}
            for row in self.random.choices(rows, k=200)
        ]

    def event_envelopes(self) -> list[dict]:
        paths = self.paths("intel", ["json"], 12) + self.paths("partner", ["json"], 12)

        def make_attribute() -> dict:
            rare_domain = f"r{self.random.randrange(40)}.test"
            return {
                "comment": self.pick('say "hi"\n', None),
                "to_ids": self.pick(True, True, False, None),
                "type": self.pick(
                    "ip-src", "ip-dst", "domain", "domain", "sha256", "url", None
                ),
                "value": self.pick(
                    self.pick(*ADDRESSES), self.pick(*HOSTS), rare_domain
                ),
            }

        def make_event() -> dict:
            return {
                "attribute": self.some(lambda: self.maybe(make_attribute()), 4),
                "date": self.pick(*TIMESTAMP_STRINGS),
                "id": self.pick(7, None),
                "info": self.pick("2024", None),
                "org": self.pick({"name": "org"}, {}, None),
                "publish_timestamp": self.pick(*EPOCHS),
                "published": self.pick(True, False, None),
                "tag": self.some(lambda: self.pick({"name": "red"}, {}, None)),
                "timestamp": self.pick(*EPOCHS),
                "uuid": self.maybe(f"u{self.random.randrange(50)}"),
            }

        return [
            {"file_path": self.pick(*paths), "event": self.maybe(make_event())}
            for _ in range(120)
        ]

    def vuln_lines(self) -> list[dict]:
        tags = [
            [],
            ["a", None],
            [{"k": ["é"], "z": 1}],
            [1, True],
            '["a"]',
            '["a"] x',
            "",
            5,
            None,
        ]

        def make_line() -> str:
            text = json.dumps(
                self.sparse(
                    id=self.pick(*VULNERABILITIES),
                    vulnStatus=self.pick("Analyzed", "Analyzed", "Modified", None),
                    description=self.pick("runs code", "leaks a name", ""),
                    published=self.pick("2024-01-01", *TIMESTAMP_STRINGS[-4:]),
                    lastModified=self.pick(*TIMESTAMP_STRINGS),
                    cveTags=self.pick(*tags),
                    metrics=self.pick(
                        {"baseScore": 7, "baseSeverity": "HIGH"}, {"baseScore": 1.5}
                    ),
                )
                | self.pick(
                    *[{}] * 20,
                    {"exploited": True},
                    {"exploited": None},
                    {"legacyRef": ""},
                )
            )
            malformed = [
                text[:-9],
                f"{text} junk",
                text + text,
                f"[{text}]",
                "[]",
                "null",
                "7",
                "{}",
            ]
            return self.pick(
                *[text] * 40, *malformed, f"  {text} ", "", "  ", "{'id': 'V-1'}"
            )

        return [
            {"file_path": path, "line_no": index + 1, "line": make_line()}
            for path in self.paths("vulns", ["json"], 40)
            for index in range(self.pick(1, 3, 15))
        ]

    def files(self, feed: str, suffix: str, make_body: Callable[[], str]) -> list[dict]:
        return [
            {"file_path": path, "body": self.pick(*[make_body()] * 12, "", " \n")}
            for path in self.paths(feed, [suffix], 40)
        ]

    def json_body(self, document: object) -> str:
        text = json.dumps(document, indent=self.pick(None, 2), ensure_ascii=False)
        truncated = text[: self.random.randrange(1, len(text))]
        return self.pick(*[text] * 8, truncated, "<html><body>busy</body></html>")

    def service_files(self) -> list[dict]:
        def make_record() -> str:
            fields = [
                (self.pick(*ADDRESSES) or "") + self.pick(*PREFIX_LENGTHS),
                self.pick("Mail", '"Cdn, Ltd"', " padded ", "", '""'),
                *("dns", "02", "text", self.pick(*TIMESTAMP_STRINGS) or "", "surplus"),
            ]
            return ",".join(fields[: self.pick(0, 1, 2, 6, 6, 6, 7)])

        def make_body() -> str:
            header = "ip_range,name,category,trust_level,description,scan_time"
            return self.pick("\n", "\r\n").join(
                [header, *(self.some(make_record, 4) or [])]
            )

        return self.files("services", "csv", make_body)

    def exposure_files(self) -> list[dict]:
        def make_record() -> dict:
            return self.sparse(
                timestamp=self.pick(*TIMESTAMP_STRINGS),
                ip=self.pick(*ADDRESSES[:4], None),
                port=self.pick(22, 22, 80, None),
                tag=self.pick("open", "open", "Open", None),
                banner="ready\r\n",
            )

        def make_body() -> str:
            return self.json_body(
                self.pick(make_record(), self.some(make_record, 20) or [])
            )

        return self.files("exposure", "json", make_body)

    def stix_files(self) -> list[dict]:
        stix_types = ["indicator"] * 4 + ["malware", "campaign", "intrusion-set"]

        def make_id(stix_type: str | None = None) -> str:
            return f"{stix_type or self.pick(*stix_types)}--{self.random.randrange(25)}"

        def make_object() -> dict:
            stix_type = self.pick(*stix_types, *["relationship"] * 8)
            stix_id = make_id(stix_type) + (
                f"-{self.pick(1, 2, 3)}" if stix_type == "relationship" else ""
            )
            return self.sparse(
                type=stix_type,
                id=stix_id,
                modified=self.pick(*TIMESTAMP_STRINGS[-10:]),
                name=self.pick("x", "y"),
                revoked=self.pick(True, *[False] * 12, None),
                source_ref=make_id(),
                target_ref=make_id(),
                pattern=f"[domain-name:value = '{self.pick(*HOSTS)}' OR ipv4-addr:value != 'no'"
                f" OR file:hashes.'SHA-256' = '{self.pick('AB', 'ab')}']",
            )

        def make_body() -> str:
            objects = self.some(lambda: self.maybe(make_object()), 30) or []
            return self.json_body(
                self.sparse(type="bundle", id=make_id("bundle"), objects=objects)
            )

        return self.files("bundles", "stix", make_body)

    def advisory_files(self) -> list[dict]:
        def make_advisory() -> str:
            children = [
                self.pick("<title> a &amp; b </title>", "<title>007</title>", ""),
                self.pick(
                    "<issued>2024-11-20</issued>", "<issued>2024-11-31</issued>", ""
                ),
                self.pick('<score system="base">7</score>', "<score>1.5</score>", ""),
                self.pick("<summary><![CDATA[<b>&amp;</b>]]></summary>", ""),
                *(
                    f"<vuln> {vuln_id} </vuln>"
                    for vuln_id in self.pick([], ["V-1"], ["V-2", "V-2"])
                ),
            ]
            return (
                f'<advisory id="{self.pick(1, 2, 3, 4)}">{"".join(children)}</advisory>'
            )

        def make_body() -> str:
            bulletin = f"<bulletin>{''.join(self.some(make_advisory) or [])}</bulletin>"
            return self.pick(
                *[f'<?xml version="1.0"?>\n{bulletin}'] * 9, "<html>busy</html>"
            )

        return self.files("advisories", "xml", make_body)

    def landing_files(self) -> list[dict]:
        paths = [
            *self.paths("scanner", ["json", "ndjson", "json.gz"], 900),
            *self.paths("small", ["csv", "json"], 25),
            *(
                f"hourly/2024/11/{folder}/a.json"
                for folder in ("20/1", "20/01", "20/7", "22")
            ),
            *("top.json", "other.json", "2024/11/25/a.json", "scanner//a.json"),
        ]
        return [
            {
                "file_path": path,
                "size_bytes": self.pick(0, 1, 1, 2, 5, 400),
                "modified_at": self.instant(),
                "content_md5": self.pick("aa", "bb", "AA", None),
            }
            for path in paths
        ]

    def feed_configs(self) -> list[dict]:
        defaults = {"json_multiline": False, "partition_format": "yyyy/MM/dd"}
        configs = [
            ("scanner", "scanner", "json", {"partition_format": "yyyy/MM/dd HH:mm:ss"}),
            ("intel", "intel", "json", {"partition_field": "loaded on"}),
            ("archive", "scanner", "json.gz", {}),
            ("vulns", "vulns", "json", {}),
            ("services", "services", "csv", {"write_mode": "overwrite"}),
            ("exposure", "exposure", "json", {"json_multiline": True}),
            ("bundles", "bundles", "stix", {"json_multiline": True}),
            ("advisories", "advisories", "xml", {"xml_row_tag": "advisory"}),
            ("hits", "sinkhole", "avro", {}),
            ("silent", "silent", "csv", {}),
            ("no_tag", "advisories", "xml.gz", {"xml_row_tag": ""}),
            ("no_mode", "silent", "csv", {"write_mode": ""}),
            ("no_type", "sinkhole", "parquet.gz", {}),
        ]
        return [
            {
                "table_name": table,
                "feed": feed,
                "file_type": file_type,
                **defaults,
                **overrides,
            }
            for table, feed, file_type, overrides in configs
        ]

    def column_list(self) -> list | None:
        names = ("port", "Port", "ip", None)
        types = ("int", "bigint", None)
        return self.some(
            lambda: self.maybe({"name": self.pick(*names), "type": self.pick(*types)})
        )

    def ingest_runs(self) -> list[dict]:
        file_types = [
            *["json"] * 3,
            "ndjson",
            "json.gz",
            "csv",
            "xml.gz",
            "JSON",
            "",
            None,
        ]
        return [
            {
                "run_id": run_id,
                "started_at": self.instant() - timedelta(days=self.pick(0, 8, 8)),
                "feed": self.pick(
                    "scanner", "scanner", "small", "2024", "scanner/eu", None
                ),
                "table_name": self.pick("n.a", "n.a", "n.A", "n.b", None),
                "period_text": self.pick(*PERIODS),
                "catchup": self.random.random() < 0.15,
                "file_type": self.pick(*file_types),
                "xml_row_tag": self.pick("row", "", None),
                "partition_format": self.pick(
                    "yyyy/MM/dd", "yyyy/MM/dd HH:mm:ss", "yyyy", None
                ),
                "write_mode": self.pick("append", "overwrite", "Append", None),
                "batch_columns": self.column_list(),
            }
            for run_id in range(300)
        ]

    def table_snapshots(self) -> list[dict]:
        return [
            {
                "snapshot_id": snapshot_id,
                "parent_id": self.pick(
                    *[snapshot_id - 1] * 9,
                    snapshot_id,
                    self.random.randrange(130),
                    None,
                ),
                "table_name": self.pick("n.a", "n.a", "n.A", "n.c"),
                "committed_at": self.instant() - timedelta(days=self.pick(0, 8)),
                "operation": self.pick(
                    "create", "append", "append", "overwrite", "Overwrite"
                ),
                "run_id": self.maybe(self.random.randrange(-5, 90)),
                "load_stamp": utc(self.pick("2024-12-01", "2024-12-01T05:00")),
                "added_records": self.pick(0, 1, 10, 1000, None),
                "elapsed_s": self.pick(
                    0.0, -1.0, 0.5, 8.0, float("nan"), float("-inf"), None
                ),
                "table_columns": self.column_list(),
            }
            for snapshot_id in range(120)
        ]


def write_datasets(output_dir: Path, seed: int | None) -> str:
    """Write all datasets to `output_dir` and return its path. They are empty if `seed` is None.

    Requires an active Spark session.
    """
    generator = EdgeCaseGenerator(seed)
    for name, schema in SCHEMAS.items():
        rows = [] if seed is None else getattr(generator, name)()
        table = pa.Table.from_pylist(rows, to_arrow_schema(as_struct(schema)))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
