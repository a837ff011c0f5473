"""Check the end-to-end audit and national raster alignment against independent SQL for their stages."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from hazegrid.operators import mosaic
from hazegrid.plans import city_audit, modelling, national, sql
from tests import awkward_tables
from tests.comparison import assert_same_rows, run_sql

CELL = ["row_idx", "col_idx"]


def query_to_pandas(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql.statement(name), data_dir).to_pandas()


def expected_verdicts(surface: pd.DataFrame, data_dir: str):
    gaps, levels, centres = (
        query_to_pandas(name, data_dir)
        for name in ("network_gap", "cell_levels", "clipped_cells")
    )
    for city_id in query_to_pandas("clipped_grids", data_dir).city_id:
        months = gaps[(gaps.city_id == city_id) & gaps.gap.notna()].set_index("month")
        verdict = {"city_id": city_id, "n_months": len(months)}
        if len(months):
            cells = surface[
                (surface.city_id == city_id) & surface.month.isin(months.index)
            ]
            by_month = (
                cells.assign(dose=cells.corrected_pm25 * cells.people)
                .groupby("month")[["dose", "people"]]
                .sum()
            )
            corrected_pm25 = (by_month.dose / by_month.people).mean()
            network_pm25 = months.network_pm25.mean()
            candidates = levels[
                (levels.city_id == city_id)
                & (levels.people > 0)
                & (levels.n_sites == 0)
            ]
            values = (
                cells.merge(candidates[CELL])
                .pivot(index=CELL, columns="month", values="corrected_pm25")
                .dropna()
            )
            new_network_means = (values + months.network_pm25 * months.n_stations) / (
                months.n_stations + 1
            )
            remaining_gaps = corrected_pm25 - new_network_means.mean(axis=1)
            best = remaining_gaps.abs().round(6).sort_index().idxmin()
            centre = centres[centres.city_id == city_id].set_index(CELL).loc[best]
            verdict |= dict(
                zip(CELL, best),
                lon=centre.lon,
                lat=centre.lat,
                remaining_gap=remaining_gaps[best],
            )
            verdict |= {
                "exposure_pm25": months.exposure_pm25.mean(),
                "network_pm25": network_pm25,
            }
            verdict |= {
                "corrected_pm25": corrected_pm25,
                "corrected_gap": corrected_pm25 - network_pm25,
            }
        yield verdict


def test_interrupted_audit_resumes_with_correct_verdicts(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def raise_error(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped for the test"
    ):
        patch.setattr(city_audit.BiasModel, "load", raise_error)
        city_audit.audit_cities(spark, awkward_dir, str(tmp_path))
    with monkeypatch.context() as patch:
        for completed_stage in ("ingest_and_validate", "run_alignment"):
            patch.setattr(city_audit, completed_stage, raise_error)
        patch.setattr(city_audit.BiasModel, "fit", raise_error)
        verdicts = city_audit.audit_cities(spark, awkward_dir, str(tmp_path)).toArrow()

    surface = modelling.learned_exposure_surface(spark, awkward_dir).toPandas()
    assert_same_rows(
        verdicts,
        pa.Table.from_pylist(
            list(expected_verdicts(surface, awkward_dir)), verdicts.schema
        ),
    )
    assert 0 < verdicts["row_idx"].null_count < verdicts.num_rows


def test_national_cell_averages_valid_points(spark):
    points_df = spark.sql(
        """
        SELECT * FROM VALUES (77.001D, 28.019D, 10D), (77.019D, 28.001D, 40D), (77.01D, 28.01D, NULL),
            (77.021D, 28.001D, 7D), (NULL, NULL, 1D), (double('nan'), 0D, 1D) AS points(lon, lat, pm25)"""
    )
    assert sorted(mosaic.average_by_cell(points_df, "pm25", 50).collect()) == [
        (3099, 12850, 25),
        (3099, 12851, 7),
    ]


def extract_raster_window(
    cells: pd.DataFrame, centres: pd.DataFrame, cells_per_degree: int
):
    """Return the row offset, column offset and dense values of a national raster window around the centres."""
    rows, cols = (
        np.arange(
            int(degrees.min() * cells_per_degree) - 9,
            int(degrees.max() * cells_per_degree) + 9,
        )
        for degrees in (90 - centres.lat, centres.lon + 180)
    )
    dense = (
        cells.set_index(CELL)
        .iloc[:, -1]
        .reindex(pd.MultiIndex.from_product([rows, cols]))
    )
    return (
        rows[0],
        cols[0],
        dense.to_numpy(object, na_value=None).reshape(len(rows), len(cols)),
    )


def test_national_raster_alignment_matches_per_city_windows(
    spark, awkward_dir, tmp_path
):
    aligned = national.align_national_rasters(
        spark, awkward_dir, str(tmp_path)
    ).toArrow()
    satellite, population = (
        pd.read_parquet(f"{tmp_path}/rasters/{n}/cells")
        for n in ("satellite", "population")
    )
    assert "city_id" not in {*satellite, *population}

    builder = awkward_tables.Builder()
    for city_id, centres in query_to_pandas("common_grid_cells", awkward_dir).groupby(
        "city_id"
    ):
        for month in awkward_tables.MONTHS:
            top, left, values = extract_raster_window(
                satellite[satellite.month == month], centres, 50
            )
            builder.tables["satellite_cells"] += [
                (
                    city_id,
                    month,
                    90 - (top + row + 0.5) / 50,
                    (left + col + 0.5) / 50 - 180,
                    value,
                )
                for (row, col), value in np.ndenumerate(values)
            ]
        top, left, values = extract_raster_window(population, centres, 1200)
        header = (
            left / 1200 - 180,
            90 - top / 1200,
            1 / 1200,
            -1 / 1200,
            *values.shape[::-1],
            None,
        )
        builder.tables["raster_grids"].append((city_id, "population", None, *header))
        builder.tables["population_cells"] += [
            (city_id, *cell, value) for cell, value in np.ndenumerate(values)
        ]
    per_city_dir = awkward_tables.write(
        tmp_path, {**builder.tables, "boundaries": awkward_tables.build()["boundaries"]}
    )
    mask_sql, satellite_sql, population_sql = map(
        sql.statement, ("city_mask", "align_satellite", "align_population")
    )
    expected_sql = f"""SELECT city_id, month, row_idx, col_idx, pm25, people
                   FROM ({mask_sql}) JOIN ({satellite_sql}) USING (city_id, row_idx, col_idx)
                   JOIN ({population_sql}) USING (city_id, row_idx, col_idx)"""
    assert_same_rows(
        aligned, run_sql(expected_sql, per_city_dir), tolerance=1e-4
    )  # Per-city population is float32

    totals = pd.read_parquet(tmp_path / "reports/population_totals")
    assert totals.national_population.tolist() == pytest.approx(
        [population.people.sum()] * 6
    )
    assert totals.population_after.sum() == pytest.approx(
        aligned.to_pandas().people.sum() / 3
    )
