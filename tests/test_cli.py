"""Tests for the command-line interface."""

import shutil
from pathlib import Path

import pytest

from reachmart.cli import build_parser, main
from reachmart.jobs import JOBS
from tests.support import assert_matches_definition


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


@pytest.mark.parametrize(
    "argv",
    [
        ["weekly_refresh", "feeds"],
        ["weekly_refresh", "feeds", "--warehouse", "w", "--environment", "staging"],
    ],
)
def test_write_job_requires_warehouse_and_valid_environment(argv):
    with pytest.raises(SystemExit):
        build_parser().parse_args(argv)


def test_report_is_written_to_output_folder(spark, awkward_source, tmp_path):
    main(["campaign_popularity", awkward_source, "--output", str(tmp_path / "report")])
    assert_matches_definition(
        spark.read.parquet(str(tmp_path / "report")), awkward_source, "campaign_mart"
    )


def test_overwriting_table_leaves_one_superseded_folder(
    spark, awkward_source, warehouse, capsys
):
    env_args = ["--environment", "production"]
    main(
        ["land_purchases", awkward_source, "--warehouse", warehouse.location, *env_args]
    )
    main(
        [
            "stream_land_feeds",
            awkward_source,
            "--warehouse",
            warehouse.location,
            *env_args,
        ]
    )
    assert "product_id" in capsys.readouterr().out
    main(["superseded", warehouse.location, *env_args])
    (folder,) = capsys.readouterr().out.splitlines()
    assert folder.startswith(
        f"{warehouse.location}/prod_raw/user_purchases/_data/write="
    )


def test_audits_read_published_tables_without_modifying_them(
    spark, awkward_source, warehouse, tmp_path
):
    def run_job(*argv: str):
        main(
            [
                *argv,
                "--warehouse",
                warehouse.location,
                "--output",
                str(tmp_path / argv[0]),
            ]
        )
        return spark.read.parquet(str(tmp_path / argv[0]))

    run_job("user_mart_publish", awkward_source, "--environment", "production")
    run_job("incremental_refresh", awkward_source)
    files_before = set(Path(warehouse.location).rglob("*"))
    assert run_job("diff_environments").isEmpty()
    for audit in run_job("audit_environment", awkward_source).collect():
        assert audit.source_rows == audit.landed_rows == audit.mart_total > 0
        assert audit.users_missing == audit.users_behind == 0
    assert set(Path(warehouse.location).rglob("*")) == files_before


def test_feed_path_can_be_overridden(spark, awkward_source, empty_source, tmp_path):
    custom_path = shutil.copytree(
        f"{awkward_source}/card_sends.parquet", tmp_path / "outbox"
    )
    main(
        [
            "send_profile",
            empty_source,
            "--card-sends",
            str(custom_path),
            "--output",
            str(tmp_path / "report"),
        ]
    )
    assert_matches_definition(
        spark.read.parquet(str(tmp_path / "report")), awkward_source, "send_profile"
    )
