"""Incremental loads: files processed once, restarts resume, replays do not double count."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from vitalis.operators import strata
from vitalis.plans.corrections import STRATUM, stratum_columns
from vitalis.sources.tables import CASE_REPORTS, DEATHS
from vitalis.streaming import jobs
from vitalis.streaming.incremental import land_new_rows, merge_delta

UTC = dt.timezone.utc


def arrow_schema(struct):
    mapping = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string(), "timestamp": pa.timestamp("us", tz="UTC")}
    return pa.schema([(f.name, mapping[f.dataType.simpleString()]) for f in struct.fields])


def drop_file(folder, name, rows, struct, seq):
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows)) if rows else [[] for _ in struct.fields]
    table = pa.table({f.name: pa.array(list(c), type=arrow_schema(struct).field(f.name).type)
                      for f, c in zip(struct.fields, cols)})
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    os.utime(path, (1_600_000_000 + seq, 1_600_000_000 + seq))


def t(day, sec=0):
    return dt.datetime(2024, 1, day, 0, 0, sec, tzinfo=UTC)


# Made-up death registrations for the test; the third file repeats a row of the second
# with another load time, the second file holds a late registration of 2021, and the
# third a stratum whose only count is missing.
FILE_A = [(2021, "6", "X", "I21", "masculino", "01.De a 0  a 14 anios", 2, "defweb_2005_2021.csv", t(1)),
          (2021, "6", "X", "I21", "masculino", "01.De a 0  a 14 anios", 2, "defweb_2005_2021.csv", t(1)),
          (2021, "06", "X", "i21", "Masculino", "01.De a 0  a 14 anios", None, "defweb_2005_2021.csv", t(1, 5))]
FILE_B = [(2021, " 6", "X", "I21 ", "MASCULINO", "01.De a 0  a 14 anios", 3, "defweb_2022.csv", t(2)),
          (2022, "30", None, None, None, None, 1, "defweb_2022.csv", t(2))]
FILE_C = [(2022, "30", None, None, None, None, 1, "defweb_2022.csv", t(2)),
          (2023, "30", None, "U07", "femenino", "02.De 15 a 34 anios", 4, "defweb_2023.csv", t(3)),
          (2023, "2", "Y", "A01", "femenino", "03.De 35 a 54 anios", None, "defweb_2023.csv", t(3))]


def brute_force(spark, rows):
    df = spark.createDataFrame(rows, DEATHS).dropDuplicates()
    keyed = df.select(*stratum_columns(), "cantidad", "archivo", "cargado_en")
    return keyed.groupBy(*STRATUM).agg(
        F.coalesce(F.sum("cantidad"), F.lit(0)).alias("cantidad"),
        F.count_distinct("archivo").cast("int").alias("archivos"),
        F.max(F.struct("cargado_en", "archivo")).getField("archivo").alias("ultimo_archivo"),
    )


def test_death_load_resumes_after_a_stop(spark):
    landing, state = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="state-")
    drop_file(landing, "a.parquet", FILE_A, DEATHS, 1)
    drop_file(landing, "b.parquet", FILE_B, DEATHS, 2)
    first = jobs.load_deaths_incrementally(spark, landing, state)
    assert_same_rows(first.collect(), brute_force(spark, FILE_A + FILE_B).collect())
    drop_file(landing, "c.parquet", FILE_C, DEATHS, 3)
    final = jobs.load_deaths_incrementally(spark, landing, state)
    expected = brute_force(spark, FILE_A + FILE_B + FILE_C).collect()
    assert_same_rows(final.collect(), expected)
    again = jobs.load_deaths_incrementally(spark, landing, state)
    assert_same_rows(again.collect(), expected)
    row = [r for r in final.collect() if r.anio == 2021][0]
    assert (row.provincia, row.causa, row.sexo, row.cantidad, row.archivos, row.ultimo_archivo) == (
        "06", "I21", "masculino", 5, 2, "defweb_2022.csv")
    only_null = [r for r in final.collect() if r.causa == "A01"][0]
    assert (only_null.provincia, only_null.cantidad) == ("02", 0)


def test_a_replayed_batch_is_not_counted_twice(spark):
    state = tempfile.mkdtemp(prefix="replay-")
    batch = spark.createDataFrame(FILE_A + FILE_B, DEATHS)
    for _ in range(2):
        rows = land_new_rows(spark, batch, f"{state}/rows", 0)
        merge_delta(spark, f"{state}/strata", jobs._death_delta(rows), STRATUM, jobs.DEATH_COMBINE, 0)
    got = jobs.death_strata_view(spark, f"{state}/strata")
    assert_same_rows(got.collect(), brute_force(spark, FILE_A + FILE_B).collect())


def test_a_large_batch_is_landed_in_more_shares_not_larger_ones(spark, scratch, monkeypatch):
    monkeypatch.setattr(strata, "ROWS_PER_TASK", 50)
    batch = lambda first, last: spark.range(first, last).selectExpr("CAST(2024 AS INT) AS anio", "id")
    land_new_rows(spark, batch(0, 100), scratch, 0)
    landed = land_new_rows(spark, batch(50, 1000).union(batch(50, 1000)), scratch, 1)
    assert sorted(r.id for r in landed.collect()) == list(range(100, 1000))
    files = landed.groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in files) < 100


def case(week, dept, n, reported, event="Dengue", prov=30, year=2024, code=3):
    return (prov, dept, year, week, code, "x", event, n, f"vigilancia_{year}.csv", reported)


def test_weekly_cases_count_late_reports_in_their_week(spark):
    landing, state = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="state-")
    # Made-up case reports: week 1 of 2024 starts on 2023-12-31.
    early = [case(1, "008", 2, t(2)), case(1, "008", 2, t(2)), case(1, "008", None, t(3), "dengue ")]
    late = [case(1, "008", 5, dt.datetime(2024, 3, 20, tzinfo=UTC)), case(None, None, 1, t(4), "Zika")]
    drop_file(landing, "1.parquet", early, CASE_REPORTS, 1)
    drop_file(landing, "2.parquet", late, CASE_REPORTS, 2)
    weekly = {(r.sepi_min, r.evento): (r.casos, r.reportes) for r in jobs.stream_weekly_cases(spark, landing, state).collect()}
    assert weekly == {(1, "Dengue"): (7, 3), (None, "Zika"): (1, 1)}
    cut_state = tempfile.mkdtemp(prefix="cut-")
    cut = {(r.sepi_min, r.evento): (r.casos, r.casos_tardios) for r in jobs.stream_cases_with_cutoff(spark, landing, cut_state).collect()}
    assert cut == {(1, "Dengue"): (2, 5)}
    assert spark.read.parquet(f"{cut_state}/late").count() == 1


def test_a_file_delivered_twice_changes_nothing_and_later_files_load(spark, scratch):
    landing, state = f"{scratch}/in", f"{scratch}/state"
    os.makedirs(landing)
    assert jobs.load_deaths_incrementally(spark, landing, state).count() == 0
    drop_file(landing, "a.parquet", FILE_A, DEATHS, 1)
    once = jobs.load_deaths_incrementally(spark, landing, state).collect()
    drop_file(landing, "a-again.parquet", FILE_A, DEATHS, 2)
    assert_same_rows(jobs.load_deaths_incrementally(spark, landing, state).collect(), once)
    drop_file(landing, "b.parquet", FILE_B, DEATHS, 3)
    both = f"{scratch}/both"
    drop_file(both, "a.parquet", FILE_A, DEATHS, 1)
    drop_file(both, "b.parquet", FILE_B, DEATHS, 2)
    expected = jobs.load_deaths_incrementally(spark, both, f"{scratch}/other").collect()
    assert_same_rows(jobs.load_deaths_incrementally(spark, landing, state).collect(), expected)
