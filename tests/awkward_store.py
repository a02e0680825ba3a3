"""Generate a small artifact store of edge-case rows. All data, including the malformed text, is synthetic.

Only keys are guaranteed to be valid. The data is skewed: one file system, one file, one build and one CSV file
each account for a third of their tables. Every table is shuffled and split across several files.
"""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MICROSECOND = timedelta(microseconds=1)
TIME_BOUNDARIES = [
    datetime.fromisoformat(f"{day}T00:00Z")
    for day in (
        "1970-01-01",
        "2022-01-01",
        "2022-10-01",
        "2023-01-01",
        "2023-08-08",
        "2023-09-01",
        "2024-01-01",
    )
]
TIMES = [
    boundary + offset * MICROSECOND
    for boundary in TIME_BOUNDARIES
    for offset in (-1, 0, 1)
] + [None] * 4
EXTREME_TIMES = [
    datetime(1582, 10, 10, 1, tzinfo=UTC),
    datetime.max.replace(tzinfo=UTC),
]

TEXTS = [
    *(
        "",
        " ",
        " a ",
        "a",
        "A",
        "a\n",
        "\r",
        "a\r\nb",
        "\t",
        "\0",
        "\0a",
        "#",
        "﻿a",
        "\x85",
        " ",
    ),
    *(
        "\\N",
        "\\\\N",
        "\\",
        "a\\",
        "NULL",
        "null",
        '"',
        '""',
        'a"b',
        '\\"',
        '",',
        ",",
        "'",
    ),
    *("é", "é", "￿", "\U0001f600", "007", "0", "00\n", "٠١"),
]
NAMES = [
    "x.jar",
    "x.JAR",
    "x. zip ",
    "x.tgz\n",
    "x.jar\t",
    "jar",
    "x.zıp",
    "x.ZİP",
    ".tgz",
    "b/c",
    *TEXTS,
]
FOLDERS = ["/", "/a/", "/a/b/", "", "/A/", "/" + "long/" * 300]
HOT_SYSTEM = "java:hosted:hot"
SYSTEMS = [
    "java:remote:main-mirror",
    "",
    " ",
    "a",
    "A",
    "￿",
    "\U0001f600",
    *(f"system-{n}" for n in range(20)),
]
SIZES = [
    None,
    -1,
    0,
    1023,
    1024,
    4096,
    4097,
    1048576,
    1048577,
    2**40,
    2**53 + 1,
    -(2**53),
]
CHECKSUMS = [None, "", " ", "a" * 32, "A" * 32, "a" * 32 + "\n", "a" * 31, "\\N"]
RUNS = [-5, 0, 9, 10, 1700000000000, 1700000000001]

DETAILS = [
    *(
        None,
        "",
        "plain",
        "null",
        '"ok"',
        '[{"status": "ok"}]',
        '{"status": "ok"}',
        ' {"status":\n"retried"} ',
    ),
    *(
        '{"status": "OK"}',
        '{"Status": "ok"}',
        '{"status": ["ok"]}',
        '{"inner": {"status": "ok"}}',
    ),
    *(
        '{"status": "ok", "status": "no"}',
        '{"status": "no", "status": "ok"}',
        '{"status": null, "status": "ok"}',
    ),
    *(
        '{"status": "ok"',
        '{"status": "ok"} x',
        '{"status": "ok"}]',
        '{"status": "ok"}}',
        '{"status": "ok"},1',
    ),
    *(
        "{'status': 'ok'}",
        '{"status": "ok", "a": "\n"}',
        r'{"status": "ok", "a": "\null", "b": null}',
    ),
]

HEADERS = [
    "file_system,parent_path,file_name,file_id,size_bytes,checksum,creation,expiration",
    'checksum,"file_name",file_system,parent_path,file_id,file_id,,""',
    "file_system,parent_path,file_name,creation,Expiration, size_bytes",
    "file_system,parent_path,file_name,small,large,huge,real,day,moment,flag,nothing",
    "file_system,parent_path,file_id",
    '"file_system,parent_path,file_name',
    None,
]
BAD_NUMBERS = ['""', "+1", " 1", "1.0", "1\n", "-", "١", "9223372036854775808", "1e3"]
BAD_TIMES = [
    '""',
    "2023-02-29T00:00:00.000Z",
    "2023-01-01T24:00:00.000Z",
    "2023-01-01T23:59:60.000Z",
    "2023-01-01",
]
NUMBER_FIELDS = [
    "",
    "007",
    '"12"',
    "-0",
    "-9223372036854775808",
    "0" * 30 + "5",
] * 8 + BAD_NUMBERS
TIME_FIELDS = [
    "",
    "2024-02-29T01:02:03.456Z",
    '"1582-10-10T00:00:00.000Z"',
    "9999-12-31T23:59:59.999Z",
] * 8 + BAD_TIMES
GOOD_TEXTS = [
    '""',
    "a",
    " a ",
    'a"b',
    "a\\",
    r'"a\\"',
    r'"\"\n"',
    '"a,\r\nb"',
    "a\nb",
    "\\N",
]
TEXT_FIELDS = GOOD_TEXTS * 4 + ["", '"a', '"a"b', r'"a\"']
FIELDS = {
    "file_system": [HOT_SYSTEM, "a"],
    "parent_path": ["/", '"/a/"'],
    "file_id": NUMBER_FIELDS,
    "size_bytes": NUMBER_FIELDS,
    "creation": TIME_FIELDS,
    "expiration": TIME_FIELDS,
    "small": ["-2147483648", "0" * 50, ""],
    "large": ["2147483648", "1"],
    "huge": ["9" * 38, "-00" + "9" * 38],
    "real": ["9" * 39, "1.5E-3", "2"],
    "day": ["2024-02-29"],
    "moment": ["2024-02-29", "2024-02-29T01:02:03.456Z"],
    "flag": ["TRUE", "false"],
    "nothing": ["", '""'],
}


class _DataGenerator(random.Random):
    def hot(self, hot_value: object, other_values: list) -> object:
        return hot_value if self.random() < 1 / 3 else self.choice(other_values)

    def time(self) -> datetime | None:
        return self.hot(
            TIME_BOUNDARIES[1] + self.randrange(900 * 86400 * 10**6) * MICROSECOND,
            TIMES,
        )

    def path_values(self) -> tuple:
        file_id = self.hot(7, [None, -(2**63), *range(12)])
        expiration = self.choice([None, self.time(), self.choice(EXTREME_TIMES)])
        return (
            file_id,
            self.choice(SIZES),
            self.choice(CHECKSUMS),
            self.time(),
            expiration,
        )

    def damaged(self, values: tuple) -> tuple:
        index = self.randrange(len(values))
        old = values[index]
        truncated = (
            old.replace(microsecond=old.microsecond // 1000 * 1000)
            if isinstance(old, datetime)
            else old
        )
        return (
            *values[:index],
            self.choice([old, truncated, None, self.path_values()[index]]),
            *values[index + 1 :],
        )

    def path_tables(self) -> dict[str, list[tuple]]:
        keys = sorted(
            {
                (
                    self.hot(HOT_SYSTEM, SYSTEMS),
                    self.choice(FOLDERS),
                    self.choice(NAMES),
                )
                for _ in range(700)
            }
        )
        entries = {key: self.path_values() for key in keys}
        staged = {
            (
                run,
                *(part if self.random() < 0.95 else None for part in key),
            ): self.damaged(entries[key])
            for run in RUNS
            for key in self.sample(keys[:200], 60)
        }
        staged[1, None, None, None] = self.path_values()
        matching_keys = [key for key in keys if key[0] == "a"]
        return {
            "path_map": [
                key + entries[key]
                for key in keys
                if key in matching_keys or self.random() < 0.85
            ],
            "path_map_target": [key + entries[key] for key in matching_keys]
            + [
                key + self.damaged(entries[key])
                for key in keys
                if key[0] not in "aA" and self.random() < 0.7
            ],
            "path_map_staged": [
                key + values
                for key, values in staged.items()
                for _ in range(self.hot(3, [1]))
            ],
        }

    def csv_records(self) -> list[tuple]:
        records = [(99, 1, 0, "only,a,header")]
        for csv_id, header in enumerate(HEADERS, 8):
            run = RUNS[csv_id % 3]
            records += [(csv_id, run, 0, header)] if header else []
            for record_no in range(1, self.hot(400, [120]), 2):
                fields = [
                    self.choice(FIELDS.get(name, TEXT_FIELDS))
                    for name in (header or "a,b").split(",")
                ]
                text = self.choice(
                    [",".join(fields)] * 20
                    + [",".join(fields[1:]), ",".join(fields) + ",", ""]
                )
                records.append(
                    (csv_id, self.choice([run] * 20 + [10]), record_no, text)
                )
        return records

    def tracks(self, paths: list[tuple]) -> list[tuple]:
        targets = [(system, folder + name) for system, folder, name, *_ in paths] + [
            ("nowhere", "/x")
        ]
        builds = range(0, 400, 16)
        effects = ["UPLOAD", "upload"]
        keys = {
            (self.hot(16, builds), *self.choice(targets), self.choice(effects))
            for _ in range(500)
        }
        return [
            (
                *key,
                self.choice([True, False, None]),
                self.choice([None, *TEXTS]),
                self.choice(SIZES),
                self.choice(
                    [
                        None,
                        [],
                        [None],
                        [1691452800000],
                        *[[None, 1691452800001, 1, 1]] * 8,
                    ]
                ),
                self.choice(
                    [
                        None,
                        [],
                        [("cache", None)],
                        [("cache", "miss")],
                        [(text, text) for text in TEXTS],
                    ]
                ),
                self.choice(
                    [
                        None,
                        (None, None, None),
                        ("", 1, True),
                        (self.choice(TEXTS), 2, False),
                    ]
                ),
                "x" * 600_000 if index < 2 else self.choice(DETAILS),
            )
            for index, key in enumerate(sorted(keys))
        ]

    def file_meta(self) -> list[tuple]:
        costs = [
            "0",
            "1E-18",
            "-" + "9" * 20 + "." + "9" * 18,
            "123456789012345000",
            "1234567.890123456",
        ]
        special_floats = [
            None,
            0.0,
            -0.0,
            float("nan"),
            float("inf"),
            float("-inf"),
            0.1,
        ]
        local_times = [
            None,
            datetime(2023, 3, 12, 2, 30),
            datetime(1969, 12, 31, 23, 59, 59, 1),
        ]
        local_times += [datetime.min, datetime.max]
        return [
            (
                file_id,
                self.choice([None, *TEXTS]),
                [None, *TEXTS][file_id % (len(TEXTS) + 1)],
                self.choice(TIMES + EXTREME_TIMES),
                self.choice(local_times),
                self.choice([None, date.min, date.max, date(1582, 10, 10)]),
                self.choice([None, *map(Decimal, costs)]),
                self.choice([*special_floats, 3.4028234e38, 1e-45]),
                self.choice([*special_floats, 1.7976931348623157e308, 5e-324]),
                self.choice([None, -(2**31), 0]),
                None,
                self.choice([True, False, None]),
                self.choice([None, b"", b"\\N", bytes(range(256))]),
            )
            for file_id in range(-3, 150)
        ]

    def file_systems(self) -> list[tuple]:
        names = [HOT_SYSTEM, *SYSTEMS[:-2]]
        return [
            (
                name,
                self.choice(["java", "Java", "", None]),
                self.choice(["hosted", "group", None]),
                (
                    "prod"
                    if name in ("￿", "\U0001f600")
                    else self.choice(["Prod", "dev", None])
                ),
                self.choice([True, False, False, None]),
                (
                    ["a"]
                    if len(name) == 1 and name > "z"
                    else [None, "unknown", name, *self.choices(names, k=2)]
                ),
            )
            for name in names
        ] + [
            ("lonely", None, None, "prod", None, None),
            ("bare", None, None, "prod", None, []),
        ]

    def staged_objects(self) -> list[tuple]:
        folders = [
            f"{name}_{run:013d}"
            for name in ("a", "a_b", "_", "", "a\nb", ".a")
            for run in (1, 2, 3)
        ]
        folders += [
            "a_123",
            "a_00000000000001",
            "a_0000000000001\n",
            "",
            "ks/table",
            "\U0001f600",
        ]
        files = [
            "_SUCCESS",
            "part-0",
            ".part-0.crc",
            "_temporary/0/part",
            "_temporary",
            "sub/_SUCCESS",
        ]
        files += ["", "/x", "a\n_b"]
        paths = files + [f"{folder}/{file}" for folder in folders for file in files]
        sites = ("bucket", "source_volume", "target_volume", "Bucket")
        return [
            (path, site, self.choice([0, 0, 2**40]), self.choice(TIMES[:-4]))
            for path in sorted(set(paths))
            for site in sites
            if self.random() < 0.5
        ]

    def table_specs(self) -> list[tuple]:
        numbers = (
            [None] * 20
            + ["5", "007", "999999999"] * 4
            + ["", "0", "000", "-1", "5\n", " 5", "1000000000", "٥"]
        )
        names = [None, "", "a", "a", "a", "A", " "]
        return [
            (
                f"job-{job}",
                spec_no,
                self.choice([True, True, False, None]),
                self.choice([None, "", "CSV", "csv ", "Parquet", "orc"]),
                *self.choices(names, k=5),
                self.choice([None, "", "one"]),
                *self.choices(numbers, k=3),
            )
            for job in range(25)
            for spec_no in range(1, 6)
        ]

    def order_lines(self) -> list[tuple]:
        quantities = [None, 0.0, -0.0, float("nan")]
        fixed_values = (1.0, 0.0, 0.0, "A", None, None)
        return [
            (
                self.hot(1, range(40)),
                1,
                1,
                self.choice([None, 1, 2]),
                self.choice(quantities),
                *fixed_values,
            )
            for _ in range(300)
        ]


def write_store(folder: Path, like: Path, empty: bool = False, seed: int = 1) -> None:
    """Write the store using the table schemas in ``like``. If ``empty`` is set, write the tables without rows."""
    generator = _DataGenerator(seed)
    tables = generator.path_tables()
    tables |= {
        "path_map_csv": generator.csv_records(),
        "track_records": generator.tracks(
            tables["path_map"] + tables["path_map_target"]
        ),
        "file_meta": generator.file_meta(),
        "file_systems": generator.file_systems(),
        "staged_objects": generator.staged_objects(),
        "table_specs": generator.table_specs(),
        "documents": [
            (doc_id, text, text, None, -doc_id)
            for doc_id, text in enumerate([None, *TEXTS, *TEXTS])
        ],
        "lineitem": generator.order_lines(),
    }
    for name, rows in tables.items():
        schema = pq.ParquetDataset(like / f"{name}.parquet").schema
        generator.shuffle(rows)
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            records = (
                []
                if empty
                else [
                    dict(zip(schema.names, row, strict=True)) for row in rows[part::3]
                ]
            )
            pq.write_table(
                pa.Table.from_pylist(records, schema),
                folder / f"{name}.parquet" / f"part-{part}.parquet",
            )
