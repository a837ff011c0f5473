"""Tests for ingestion and alignment outputs, and for error handling in both stages and the CLI."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hazegrid import cli
from hazegrid.plans import geometry, ingestion, resampling, sql
from tests.comparison import assert_same_rows, run_sql


def test_stages_run_separately_and_rerun_overwrites_output(
    spark, awkward_dir, tmp_path
):
    interim_dir, output_dir, report_dir = (
        f"{tmp_path}/{name}" for name in ("interim", "output", "reports")
    )
    for _ in range(2):
        assert (
            cli.main(
                [
                    "ingest_and_validate",
                    awkward_dir,
                    "--interim-dir",
                    interim_dir,
                    "--report-dir",
                    report_dir,
                ]
            )
            == 0
        )
    assert (
        cli.main(
            [
                "run_alignment",
                f"{awkward_dir}/boundaries.parquet",
                interim_dir,
                output_dir,
                report_dir,
            ]
        )
        == 0
    )

    for path, query_name in {
        f"{interim_dir}/readings": "validate_readings",
        f"{report_dir}/quality_report": "quality_report",
        f"{output_dir}/satellite": "align_satellite",
        f"{output_dir}/population": "align_population",
        f"{output_dir}/grids": "clipped_grids",
        f"{output_dir}/station_months": "aligned_station_months",
        f"{report_dir}/alignment_summary": "alignment_summary",
    }.items():
        expected = run_sql(sql.statement(query_name), awkward_dir)
        assert_same_rows(
            spark.read.parquet(path).select(expected.column_names).toArrow(), expected
        )
    assert len(list(Path(output_dir).glob("satellite/month=*"))) == 3
    assert spark.read.parquet(f"{output_dir}/band_months").count() == 14
    assert dict(
        spark.read.parquet(f"{report_dir}/unaligned_cities").collect()
    ) == dict.fromkeys([7, 8], "no usable boundary")


def test_failed_source_is_reported_and_blocks_only_downstream_stage(
    spark, awkward_dir, tmp_path, caplog
):
    for name in ("raster_grids", "population_cells", "readings"):
        (tmp_path / f"{name}.parquet").write_bytes(
            Path(awkward_dir, f"{name}.parquet").read_bytes()
        )
    pq.write_table(
        pq.read_table(f"{awkward_dir}/stations.parquet").drop_columns("city"),
        tmp_path / "stations.parquet",
    )
    ingestion.validate_satellite(
        spark, awkward_dir, f"{tmp_path}/interim"
    )  # simulate stale output from an earlier run

    summary_df = ingestion.ingest_and_validate(
        spark, str(tmp_path), f"{tmp_path}/interim", f"{tmp_path}/reports"
    )
    assert {row.source for row in summary_df.collect()} == {
        "CPCB",
        "OpenAQ",
        "WorldPop",
    }
    [failed] = (
        spark.read.parquet(f"{tmp_path}/interim/source_status")
        .where("status = 'failed'")
        .collect()
    )
    assert failed.source == "SatPM" and "satellite_cells" in failed.reason
    notes = [
        row.note
        for row in spark.read.parquet(f"{tmp_path}/reports/quality_report").collect()
    ]
    assert "Required columns are absent: city" in notes

    dirs = [f"{tmp_path}/{name}" for name in ("interim", "output", "reports")]
    assert cli.main(["run_alignment", f"{awkward_dir}/boundaries.parquet", *dirs]) == 1
    assert "could not load SatPM" in caplog.text


def test_cli_passes_settings_to_job(spark, awkward_dir, tmp_path):
    args = [
        "--min-completeness",
        "0",
        "--valid-box",
        "-10",
        "0",
        "70",
        "75",
        "--save-to",
        f"{tmp_path}/means",
    ]
    assert cli.main(["monthly_station_means", awkward_dir, *args]) == 0
    assert spark.read.parquet(f"{tmp_path}/means").select(
        "location_id", "reliable"
    ).distinct().collect() == [("SOUTH", True)]


@pytest.mark.parametrize(
    "name",
    [
        "--help",
        "apply_monthly_load",
        "packages_to_station_months",
        "approx_exposure_quantiles",
    ],
)
def test_help_is_printed(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([name, "--help"])
    assert exc_info.value.code == 0 and "usage: hazegrid" in capsys.readouterr().out


def test_band_lookups_are_tab_separated_files(spark, awkward_dir, tmp_path):
    resampling.band_month_lookup(spark, awkward_dir, str(tmp_path))
    [lookup_path] = tmp_path.glob("band_months_by_city/city_id=1/*.csv")
    assert lookup_path.read_text() == "1\t2024-01\n2\t2024-02\n3\t2024-04\n"


def test_rejected_features_are_reported(spark, awkward_dir, tmp_path):
    geometry.reproject_boundaries(spark, awkward_dir, str(tmp_path))
    assert {
        row.reason
        for row in spark.read.parquet(f"{tmp_path}/rejected_features").collect()
    } == {
        "no CRS",
        "unsupported CRS",
        "no geometry",
        "empty geometry",
        "not a polygon",
        "malformed geometry",
    }


def test_csv_archive_validation_matches_parquet_table(spark, awkward_dir, tmp_path):
    archive = (
        pq.read_table(f"{awkward_dir}/readings.parquet").sort_by("row_id").to_pandas()
    )
    (tmp_path / "archive").mkdir()
    for name, chunk in (("a.csv", archive[:-9]), ("b.csv", archive[-9:])):
        chunk.drop(columns=["row_id", "received_at"]).to_csv(
            tmp_path / "archive" / name, index=False
        )
    flagged_df = ingestion.ingest_csv_archive(
        spark, f"{tmp_path}/archive", f"{tmp_path}/interim"
    )
    renumbered_df = flagged_df.selectExpr("3 * line + 2 AS row_id", "* EXCEPT (line)")
    archive.replace({"": None}).to_parquet(
        tmp_path / "readings.parquet"
    )  # empty CSV fields are read as null
    assert_same_rows(
        renumbered_df.toArrow(),
        run_sql(sql.statement("validate_readings"), str(tmp_path)),
    )
