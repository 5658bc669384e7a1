import pytest

from milepost import cli
from milepost.plans.catalog import QUERIES
from milepost.sources.tables import DatabaseTable
from milepost.sources.tables import scan_table
from tests.builders import alert_line, records, rows, write_files


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_lists_every_query_with_description(capsys):
    cli.main(["list-queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()


def test_job_runs_with_arguments_from_a_file(spark, tmp_path):
    lines = [alert_line(), alert_line(uuid="fog", subtype="HAZARD_WEATHER_FOG")]
    args_file = tmp_path / "fog.args"
    args_file.write_text(
        "--first-epoch=0\n--last-epoch=2000000000\n--subtypes=HAZARD_WEATHER_FOG\n"
    )
    input_dir = write_files(tmp_path / "in", {"a": lines})
    extract_path = str(tmp_path / "extract")
    cli.main(
        [
            "extract-subtypes",
            "--captures",
            input_dir,
            "--extract",
            extract_path,
            f"@{args_file}",
        ]
    )
    assert [record["uuid"] for record in records(extract_path, "|")] == ["fog"]


def test_named_query_writes_result_table(spark, odd_dir, tmp_path):
    args = ["--name", "score_means", "--data-dir", odd_dir, "--table", str(tmp_path)]
    cli.main(["query", *args])
    assert len(rows(scan_table(spark, str(tmp_path)))) == 1


def test_resolves_jdbc_table_from_url_with_options_from_spark_conf(spark):
    session = spark.newSession()
    session.conf.set("spark.milepost.jdbc.numPartitions", "4")
    table = cli.resolve_table(session, "jdbc:example://host/rail#legs")
    assert table == DatabaseTable(
        "jdbc:example://host/rail", "legs", {"numPartitions": "4"}
    )
    assert cli.resolve_table(session, "/data/legs") == "/data/legs"
