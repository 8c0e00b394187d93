"""End-to-end CLI tests, from argument parsing to written output."""

import pytest

from earshot import cli
from earshot.jobs import upkeep
from earshot.plans.index import all_plans
from earshot.plans.rehearsal import TrialRun
from earshot.sources import landing, snapshot
from tests.builders import make_history, make_page, pages, collect_rows


def run(spark, command, *flags, **options):
    option_args = [
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    ]
    cli.main([*command.split(), *flags, *option_args], spark)


def test_every_command_prints_help(capsys):
    for command in [*cli.JOBS, *cli.QUERIES, *(f"plan {name}" for name in all_plans())]:
        with pytest.raises(SystemExit, match="0"):
            cli.main([*command.split(), "--help"])
        assert "--output" in capsys.readouterr().out


def test_ingest_stream_and_report(spark, paths):
    path_options = {
        "source": paths.source,
        "target": paths.target,
        "quarantine": paths.quarantine,
    }
    landing.PAGES.land(pages(make_page(1, 1, "11:00", "10:00")), paths.source)
    run(spark, "ingest", **path_options)
    landing.PAGES.land(pages(make_page(1, 2, "12:00", "11:00")), paths.source)
    run(spark, "stream-new", "--drain", checkpoint=paths.checkpoint, **path_options)
    run(
        spark,
        "chart",
        history=paths.target,
        chart="songs",
        as_of="2024-08-22",
        output=paths.other,
    )
    assert collect_rows(spark.read.parquet(paths.other)) == [(1, 1, "Rain", 3)]


def test_job_reads_every_store_type_and_prints_no_rows(spark, awkward, paths, capsys):
    run(
        spark,
        "consolidate",
        history=snapshot.get_table_path(awkward, "play_history"),
        archive=TrialRun(spark, awkward).register_archive(),
        raw_log=snapshot.get_table_path(awkward, "play_log"),
        target=paths.target,
        quarantine=paths.quarantine,
    )
    consolidated_df = upkeep.consolidated_table(spark, paths.target).read()
    assert not consolidated_df.filter("in_history AND in_archive AND in_log").isEmpty()
    assert capsys.readouterr().out == ""


def test_stream_charts_requires_as_of_date(spark, capsys):
    with pytest.raises(SystemExit):
        run(spark, "stream-charts", source="a", target="b", checkpoint="c")
    assert "required: --as-of" in capsys.readouterr().err


def test_plan_command_accepts_plan_parameters(spark, awkward, paths):
    options = {"now": "2024-01-30T12:00:00Z", "lookback": 0.5, "output": paths.other}
    run(spark, "plan lookback_plays", folder=awkward, **options)
    earliest = min(collect_rows(spark.read.parquet(paths.other), "epoch_seconds"))
    assert (1706614200,) <= earliest < (1706652000,)
