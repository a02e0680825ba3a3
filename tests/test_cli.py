"""End-to-end CLI migration tests. The password is a dummy value."""

import re
import shutil

import pytest
import yaml

from tablehaul.cli import main
from tests.site import utc_time, table_entry
from tests.support import rows_of

ITEMS = [(1, "one", utc_time("2024-01-01")), (2, "two", utc_time("2024-02-01"))]


@pytest.fixture
def command(site, capsys):
    def run(name, *options, tables=(), **overrides):
        job_path = site.root / "job.yaml"
        job_path.write_text(
            yaml.safe_dump(
                site.document(
                    *tables or [table_entry(sourceKey="id", undoLog=True)], **overrides
                )
            )
        )
        return main([name, str(job_path), *options]), capsys.readouterr().out

    return run


def test_end_to_end_migration(spark, site, command):
    site.put_source(ITEMS)
    assert "two" in command("preview")[1]
    assert [
        command(name)[0]
        for name in ("dry-run", "create-targets", "export", "check-exports")
    ] == [0, 0, 0, 0]
    assert "shop/items/" in command("inventory")[1]
    output = command("inventory", "--rows", "1")[1]
    assert (
        "shop/items/" not in output
        and spark.read.parquet(output.split()[-1])
        .filter("prefix = 'shop/items/'")
        .count()
    )

    exit_code, report = command("import")
    assert exit_code == 0 and report.startswith("shop.items\tdone\t")
    assert command("check-arrival")[0] == 0
    assert command("undo", report.split()[-1])[0] == 0
    assert command("check-arrival")[0] == 1

    assert (
        command("catch-up", "--partition-key", "name", "--time-column", "made")[0] == 0
    )
    site.put_source(ITEMS[:1])
    assert command("check-exports")[0] == 1
    assert command("sync", "--table", "items")[0] == 0
    assert rows_of(spark.read.parquet(command("compact")[1].strip())) == ITEMS[:1]
    assert "/load-1-" in command("superseded")[1]


def test_plans_and_runs_sliced_migration(spark, site, command):
    site.put_source(ITEMS)
    site.put_target([(2, "old", None), (3, "gone", None)])
    assert re.search(r"\|name +\|2 +\|0 +\|2 +\|0 +\|3 +\|", command("profile")[1])
    assert command("estimate-size")[1].split()[::2] == ["parquet", "csv"]

    slice_plan = yaml.safe_load(
        command("plan-slices", "--time-column", "made", "--count", "4")[1]
    )
    assert [boundary.month for boundary in slice_plan["limits"]] == [1, 2]
    sliced_table = table_entry(slices={"column": "made", **slice_plan})
    assert command("migrate", "--slices", "1", "2", tables=[sliced_table])[0] == 0
    diff_df = spark.read.parquet(command("differences")[1].strip())
    assert rows_of(diff_df) == [(2, "different", ["name", "made"]), (3, "extra", [])]


def test_verifies_export_copied_between_volumes(site, command):
    site.put_source(ITEMS)
    command("export", sharedStorage=False)
    assert re.search(r"\|items .*\|true +\|true +\|", command("runs")[1])

    copy_dir = shutil.copytree(site.root / "staging", site.root / "copy")
    assert command("check-copy", str(copy_dir))[0] == 0
    next(copy_dir.rglob("part-*")).write_bytes(b"cut short")
    exit_code, report = command("check-copy", str(copy_dir))
    assert exit_code == 1 and "|size" in report


def test_imports_download_and_fails_partial_load_unless_allowed(site, command):
    site.put_source([*ITEMS, (None, "keyless", None)])
    target = site.put_target()
    volume = str(site.root / "volume")
    assert [command("export")[0], command("download", volume)[0]] == [0, 0]
    import_config = {
        "sharedStorage": False,
        "stagingRoot": volume,
        "admitUnmarked": True,
        "tables": [table_entry()],
    }
    exit_code, report = command("import", **import_config)
    assert exit_code == 1 and "partial" in report and "rejected rows: 1" in report
    assert command("import", **import_config, allowPartial=True)[0] == 0
    assert command("tune-writes", **import_config)[0] == 0
    assert rows_of(target.read()) == ITEMS


def test_table_failure_exits_nonzero_and_redacts_password(site, command, caplog):
    site.put_source(ITEMS)
    tables = [
        table_entry(filter="raise_error('login with ${SECRET} refused') IS NULL"),
        table_entry("other"),
    ]
    exit_code, report = command(
        "export", "--set", "SECRET=made-up", tables=tables, password="${SECRET}"
    )
    assert (exit_code, report.split()) == (
        1,
        ["shop.items", "failed", "shop.other", "not_run"],
    )
    assert "login with *** refused" in caplog.text and "made-up" not in caplog.text


def test_invalid_filter_fails_dry_run_and_invalid_config_fails_export(
    site, command, caplog
):
    site.put_source(ITEMS)
    exit_code, report = command("dry-run", tables=[table_entry(filter="shelf = 3")])
    assert exit_code == 1 and "shelf" in report
    assert command("export", fileFormat="orc")[0] == 2
    assert "fileFormat must be one of" in caplog.text
    assert not site.staging.exists()
