"""Cleaning of the feed, CSV input and model promotion on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from gridcast import config as C
from gridcast.operators import cleaning
from gridcast.plans import cleaning_jobs, training_jobs
from gridcast.session import completed_steps
from gridcast.sources.tables import scan_readings_csv

from test_fleet_run import fleet_rows, write_fleet

SCHEMA = "entity_id string, timestamp timestamp_ntz, activepower double, totalpowerfactor double, voltaje_promedio double, activeenergyimport_absoluto double, received_at timestamp_ntz"


def at(*when):
    return dt.datetime(2026, *when)


def test_a_late_correction_of_one_measure_keeps_the_others(spark, scratch):
    rows = [("M", at(3, 1, 10, 1), 5.0, 0.9, None, 10.0, at(3, 1, 11)), ("M", at(3, 1, 10, 1), 6.0, None, float("nan"), None, at(3, 2)),
            ("M", at(3, 1, 10, 9, 59), None, None, 120.0, None, at(3, 1, 10, 10)), ("M", at(3, 1, 10, 9, 59), None, None, 121.0, None, at(3, 1, 10, 10)),
            ("M", dt.datetime(2020, 1, 1), 1.0, 1.0, 1.0, 1.0, at(3, 1))]
    spark.createDataFrame(rows * 2, SCHEMA).write.parquet(f"{scratch}/feed")
    path = cleaning_jobs.write_clean_readings(spark, f"{scratch}/feed", f"{scratch}/out")
    assert [tuple(r)[:6] for r in spark.read.parquet(path).collect()] == [("M", at(3, 1, 10), 6.0, 0.9, 121.0, 10.0)]
    assert spark.read.parquet(f"{scratch}/out/set_aside").count() == 2


def test_energy_across_midnight_and_a_restart(spark):
    rows = [("M", at(3, 1, 18), 100.0), ("M", at(3, 2, 6), 112.0), ("M", at(3, 2, 12), 3.0), ("M", at(3, 3), 5.0), ("one", at(3, 1), 1.0)]
    slots = spark.createDataFrame(rows, f"entity_id string, timestamp timestamp_ntz, {C.COUNTER} double")
    found = {(r["entity_id"], r["day"]): r["energy_kwh"] for r in cleaning.daily_energy(slots).collect()}
    assert found == {("M", dt.date(2026, 3, 1)): 6.0, ("M", dt.date(2026, 3, 2)): 8.0}


def test_each_csv_file_is_read_by_its_own_header(spark, scratch):
    entity = 'Edificio "Ñu", planta 2 '
    quoted = '"' + entity.replace('"', '""') + '"'
    files = {
        "a.csv": f"entity_id,timestamp,activepower,totalpowerfactor,voltaje_promedio,activeenergyimport_absoluto\n{quoted},2026-03-01 00:00:00,1.5,0.9,116.0,\n",
        "b.csv": f"calidad,voltaje_promedio,activeenergyimport_absoluto,timestamp,entity_id,totalpowerfactor,activepower\nok,117.0,7.0,2026-03-01T00:10:00,{quoted},NaN,2.5\n",
    }
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as file:
            file.write(text)
    found = sorted(tuple(r) for r in scan_readings_csv(spark, scratch).collect())
    assert found == [(entity, at(3, 1), 1.5, 0.9, 116.0, None, None), (entity, at(3, 1, 0, 10), 2.5, None, 117.0, 7.0, None)]
    with open(os.path.join(scratch, "c.csv"), "w", encoding="utf-8") as file:
        file.write("entity_id,timestamp\nM,2026-03-01 00:00:00\n")
    with pytest.raises(ValueError, match="lacks the columns"):
        scan_readings_csv(spark, scratch)


def test_promotion_never_mixes_models_and_repeats_without_change(spark, scratch, monkeypatch):
    tables_dir, out = f"{scratch}/tables", f"{scratch}/models"
    write_fleet(tables_dir, fleet_rows())
    finish = training_jobs.mark_completed

    def stop_after_scalers(session, folder, step):
        finish(session, folder, step)
        if (folder, step) == (out, "scalers"):
            raise RuntimeError("stopped between tables")

    monkeypatch.setattr(training_jobs, "mark_completed", stop_after_scalers)
    with pytest.raises(RuntimeError, match="stopped"):
        training_jobs.promote_into(spark, tables_dir, out)
    with pytest.raises(ValueError, match="finished"):
        training_jobs.promoted_models(spark, out)
    monkeypatch.setattr(training_jobs, "mark_completed", finish)
    choices = {r["entity_id"]: r["choice"] for r in training_jobs.promote_into(spark, tables_dir, out).collect()}
    assert "refit" in choices.values() and "networks" in completed_steps(spark, out)
    for name in ("scalers", "drift", "networks"):
        found, stored, refit = (spark.read.parquet(f"{folder}/{name}.parquet").toPandas() for folder in (out, tables_dir, f"{out}/refit"))
        for meter in set(found.entity_id):
            source = refit if choices.get(meter) == "refit" else stored
            models = [sorted(map(repr, df[df.entity_id == meter][found.columns].to_dict("records"))) for df in (found, source)]
            assert models[0] == models[1]
