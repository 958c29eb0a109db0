"""End-to-end CLI tests, from ingesting a small log to producing a report."""

from pathlib import Path

import pytest

from logstrata.cli import main
from logstrata.plans import sql as plans_sql
from logstrata.plans.incremental import CleansedLayer
from logstrata.registry import get_queries
from logstrata.sources.tables import input_path
from logstrata.sources.versioned import VersionedTable
from logstrata.streaming import sql as streaming_sql
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.samples import LINE


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that uses the shared Spark session and expands ``@`` to ``tmp_path``."""
    return lambda command: main(command.replace("@", str(tmp_path)).split())


def test_inflate_run_resume_and_reconcile(spark, run, tmp_path, capsys):
    (tmp_path / "small.log").write_text(f"{LINE}\n" * 10)
    run("inflate @/small.log @/logs --seed 1")
    run("run @/logs @/out --stop-after raw")
    run("run @/logs @/out --resume")
    run("reconcile @/out")
    assert "|2024-03-05|   10000|" in capsys.readouterr().out
    run("verify @/out")
    assert capsys.readouterr().out.count("matches") == 10

    run("cleansed @/out/csv/rawtable @/again --format csv")
    assert (
        spark.table("cleansedtable").count()
        == spark.table("curatedtable").count()
        > 100
    )


def test_maintenance_commands_work_on_published_tables(spark, run, tmp_path, capsys):
    lines = [LINE, LINE.replace("Mar", "Jan"), LINE.replace("192.0.2.7", "192.0.2.8")]
    (tmp_path / "access.log").write_text("\n".join(lines))
    (tmp_path / "hosts.txt").write_text("192.0.2.7\n")
    run("run @/access.log @/out")
    for command in (
        "expire @/out",
        "purge @/out @/hosts.txt",
        "compact @/out",
        "verify @/out",
    ):
        run(command)
    main(
        [
            "attach",
            f"{tmp_path}/out",
            "--database",
            "kept",
            "--sql",
            "SELECT host, day FROM kept.rawtable",
        ]
    )
    assert (
        capsys.readouterr().out.count("|192.0.2.8|2024-03-05|")
        == spark.table("kept.rawtable").count()
        == 1
    )


def test_only_new_files_are_loaded(spark, run, tmp_path, capsys):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.log").write_text(LINE)
    for _ in range(2):
        run("load-new @/landing @/out --database nightly")
    assert capsys.readouterr().out.splitlines() == [
        "loaded 1 new files",
        "loaded 0 new files",
    ]
    assert spark.table("nightly.acrossdevicetable").first().no_get == 1


def test_stream_compact_and_expire(spark, run, awkward_dir, tmp_path, capsys):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "feed.parquet").symlink_to(
        input_path(awkward_dir, "log_feed")
    )
    run("stream to-warehouse @/landing @/out")
    run("compact @/out/curatedtable --order-by timestamp")
    curated = VersionedTable.open(spark, f"{tmp_path}/out/curatedtable")
    assert_matches_sql(curated.read(), awkward_dir, streaming_sql.FEED_TO_WAREHOUSE)

    (tmp_path / "hosts.txt").write_text("192.0.2.1\n")
    run("purge @/out/curatedtable @/hosts.txt")
    assert_rows_equal(
        VersionedTable.open(spark, curated.path).read(),
        curated.read().filter("host != '192.0.2.1'"),
    )

    run("expire @/out/curatedtable @/archive")
    run("unused @/out/curatedtable")
    assert "hour=2023-11-05T" in capsys.readouterr().out


def test_apply_loads(spark, run, awkward_dir, tmp_path):
    run(
        f"apply-loads {input_path(awkward_dir, 'raw_requests')} {input_path(awkward_dir, 'raw_arrivals')} @"
    )
    assert_matches_sql(
        CleansedLayer(spark, str(tmp_path)).read(),
        awkward_dir,
        plans_sql.MERGE_CLEANSED_ARRIVALS,
    )


def test_every_query_is_documented():
    docs_path = Path(__file__).parents[1] / "docs" / "queries.md"
    assert [
        name for name in get_queries() if f"| `{name}` |" not in docs_path.read_text()
    ] == []


def test_lists_queries_and_writes_query_output(run, empty_dir, tmp_path, capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_queries()
    )
    run(f"query distinct_hosts {empty_dir} --output @ --output-format single-csv")
    assert [file.read_text() for file in tmp_path.glob("*.csv")] == [
        "distinct_hosts\n0\n"
    ]
