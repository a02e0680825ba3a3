"""Tests for parsing and validating job files. All hosts, passwords and keys are fake."""

import pytest

from tablehaul import JobFileError, load_job, parse_job
from tablehaul.operators.slicing import CalendarSlices, HashSlices, RangeSlices
from tablehaul.runbook.store import JOBS_DIR
from tablehaul.sources.pacing import WriteTuning
from tests.site import table_entry

CLUSTER_JOB = """
host: old-cluster.example
port: 9042
user: mover
password: 0042
tables:
  - keyspace: shop
    table: items
    tempView: items
    filter: "made > '2024-01-01'"
    id: items_test
    outputConsistencyLevel: one
    outputBatchSizeRows: 0500
    outputConcurrentWrites:
sharedStorage: yes
fileFormat: CSV
awsAccessKeyID: made-up-key-id
awsSecretAccessKey: made-up-secret
bucketRegion:
bucketName: moves
bucketPrefix: /spring/
sessionSettings:
  fs.s3a.multipart.size: 10485760
"""


def job(*tables, **settings):
    return parse_job(
        {
            "name": "move",
            "sharedStorage": False,
            "tables": list(tables) or [table_entry()],
            **settings,
        }
    )


def load(tmp_path, yaml_text, filename="job.yaml", **variables):
    (tmp_path / filename).write_text(yaml_text)
    return load_job(tmp_path / filename, variables)


def test_loads_job_with_single_cluster_and_s3_bucket(tmp_path):
    config = load(tmp_path, CLUSTER_JOB)
    assert (config.name, config.files.name, config.staging_root) == (
        "job",
        "csv",
        "s3a://moves/spring",
    )
    assert config.source == config.target and config.source.format == "wide-column"
    assert config.source.options["spark.cassandra.auth.password"] == "0042"
    assert config.table().tuning == WriteTuning("ONE", 500, 10485760, 50)
    assert config.session_settings == {
        "fs.s3a.bucket.moves.access.key": "made-up-key-id",
        "fs.s3a.bucket.moves.secret.key": "made-up-secret",
        "fs.s3a.multipart.size": "10485760",
    }


def test_redacts_credentials(tmp_path):
    config = load(tmp_path, CLUSTER_JOB)
    assert "0042" not in repr(config) and "made-up" not in repr(config)
    assert (
        config.redact("login mover/0042 with made-up-secret")
        == "login mover/*** with ***"
    )
    with pytest.raises(JobFileError, match="not valid YAML at line 1") as exc_info:
        load(tmp_path, "password: hidden: [")
    assert "hidden" not in str(exc_info.value)


@pytest.mark.parametrize(
    "url",
    [
        "jdbc:db://db.example/shop?password=made-up&ssl=1",
        "db://mover:made-up@db.example",
    ],
)
def test_redacts_password_in_url(url):
    config = job(source={"format": "jdbc", "options": {"url": url}})
    assert config.redact(url) == url.replace("made-up", "***")


def test_defaults():
    config = job()
    assert (config.files.name, config.staging_root) == ("parquet", "/opt/spark/storage")
    assert config.table().tuning == WriteTuning("QUORUM", 2000, 10485760, 50)
    assert config.table().filter is None


def test_extends_base_file_and_substitutes_variables(tmp_path):
    (tmp_path / "base.yaml").write_text(
        "sharedStorage: true\nstagingRoot: ${ROOT}/staging\nfileFormat: csv"
    )
    yaml_text = "extends: base.yaml\nfileFormat: parquet\ntables: [{keyspace: a, table: b, tempView: c}]"
    config = load(tmp_path, yaml_text, ROOT="hdfs://nn/x: #y")
    assert (config.staging_root, config.files.name) == (
        "hdfs://nn/x: #y/staging",
        "parquet",
    )
    with pytest.raises(JobFileError, match="variable ROOT is not set"):
        load(tmp_path, yaml_text)
    with pytest.raises(JobFileError, match="extends itself"):
        load(tmp_path, "extends: job.yaml")


@pytest.mark.parametrize(
    ("slices", "rule"),
    [
        ({"column": "made", "every": "Month"}, CalendarSlices("made", "month")),
        (
            {"column": "made", "limits": ["2023-01-01", "2024-01-01"]},
            RangeSlices("made", ("2023-01-01", "2024-01-01")),
        ),
        ({"column": ["a", "b"], "count": 4}, HashSlices(("a", "b"), 4)),
    ],
)
def test_slicing_rules(slices, rule):
    assert job(table_entry(slices=slices)).table().slicing == rule


@pytest.mark.parametrize(
    ("tables", "settings", "problem"),
    [
        ([table_entry()], {"fileFormat": "orc"}, "fileFormat must be one of"),
        ([table_entry()], {"sharedStorage": None}, "sharedStorage is missing"),
        ([table_entry()], {"sharedStorage": True}, "needs bucketName or stagingRoot"),
        ([table_entry()], {"target": {"format": "keyed-parquet"}}, "path is missing"),
        ([table_entry(id=None)], {}, "id is missing"),
        ([table_entry(keyspace="../up")], {}, "keyspace may only hold"),
        ([table_entry(fitler="id > 1")], {}, "unknown setting fitler"),
        ([table_entry(outputBatchSizeBytes="10M")], {}, "must be a positive number"),
        ([table_entry(outputConcurrentWrites="000")], {}, "must be a positive number"),
        (
            [table_entry(outputConsistencyLevel="MOST")],
            {},
            "outputConsistencyLevel must be one of",
        ),
        (
            [table_entry(query="SELECT 1", filter="true")],
            {},
            "query stands in place of",
        ),
        ([table_entry(slices={"column": "made"})], {}, "exactly one of"),
        (
            [
                table_entry(
                    slices={"column": "made", "limits": ["2024-01-01", "2023-01-01"]}
                )
            ],
            {},
            "must be ascending",
        ),
        (
            [table_entry(), table_entry("other", tempView="ITEMS")],
            {},
            "the view items is listed more than once",
        ),
        (
            [table_entry(), table_entry(tempView="again")],
            {"sharedStorage": True, "bucketName": "b"},
            "would replace its own",
        ),
        (
            [table_entry(), table_entry("other", id="items")],
            {},
            "different tables have the id items",
        ),
        (["items"], {}, "tables has the wrong form"),
    ],
)
def test_rejects_invalid_settings(tables, settings, problem):
    with pytest.raises(JobFileError, match=problem):
        job(*tables, **settings)


def test_reports_all_validation_errors_together():
    with pytest.raises(JobFileError) as exc_info:
        job(
            table_entry(),
            table_entry("other", tempView=None, outputBatchSizeRows="-1"),
            fileFormat="json",
        )
    assert [error.split(":")[0] for error in exc_info.value.problems] == [
        "tables[2]",
        "tables[2]",
        "job",
    ]


@pytest.mark.parametrize(
    "name",
    sorted(path.name for path in JOBS_DIR.glob("*.yaml") if "site" not in path.stem),
)
def test_runbook_job_files_are_valid(name):
    cluster_vars = [
        f"{side}_{setting}"
        for side in ("SOURCE", "TARGET")
        for setting in ("HOST", "USER", "PASSWORD")
    ]
    assert load_job(
        JOBS_DIR / name,
        dict.fromkeys(["DATA", "WORK", "STAGING_ROOT", *cluster_vars], "anything"),
    ).tables
