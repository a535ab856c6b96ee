"""Small hand-checked cases and brute-force comparisons for the operators."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetwear.operators import features, labels, metrics, ranking, scaling, windows
from fleetwear.schema import MEASURES


def one_sensor_rows(spark, times, values, unit=1):
    rows = [(unit, t, float(v)) for t, v in zip(times, values)]
    return spark.createDataFrame(rows, "unit bigint, time bigint, x double")


def window_features(df, chunk):
    w = windows.ChunkedWindow(["unit"], "time", 4, chunk)
    framed = w.prepare(df)
    mean, std = features._rolling(w, "x", 5)
    out = framed.select(
        "unit", "time", "x", "_chunk", "_halo",
        mean.alias("roll_mean"), std.alias("roll_std"),
        features._delta(w, "x").alias("delta"), features._slope(w, "x", 3).alias("slope"),
    )
    return {r["time"]: r for r in w.finish(out).collect()}


@pytest.mark.parametrize("chunk", [1, 2, 3, 16384])
def test_small_window_case(spark, chunk):
    got = window_features(one_sensor_rows(spark, [1, 2, 3, 4, 5, 6], [1, 2, 4, 7, 11, 16]), chunk)
    assert got[4]["roll_mean"] is None and got[1]["delta"] is None and got[3]["slope"] is None
    assert got[5]["roll_mean"] == pytest.approx(5) and got[5]["roll_std"] == pytest.approx(4.062019, abs=1e-6)
    assert got[6]["roll_mean"] == pytest.approx(8) and got[6]["roll_std"] == pytest.approx(5.612486, abs=1e-6)
    assert [got[t]["delta"] for t in (2, 3, 4, 5, 6)] == [1, 2, 3, 4, 5]
    assert [got[t]["slope"] for t in (4, 5, 6)] == pytest.approx([2, 3, 4])


def test_gap_in_cycles_counts_rows(spark):
    got = window_features(one_sensor_rows(spark, [1, 2, 3, 7, 9], [1, 2, 3, 4, 5]), 4)
    assert [t for t, r in got.items() if r["roll_mean"] is not None] == [9]


@pytest.mark.parametrize("chunk", [1, 2, 5, 7])
def test_chunked_windows_equal_plain_windows(spark, chunk):
    rng = random.Random(7)
    rows = []
    for unit in range(1, 6):
        t = 0
        for _ in range(rng.randint(1, 30)):
            t += rng.choice([1, 1, 1, 2, 5])
            rows.append((unit, t, None if rng.random() < 0.1 else rng.uniform(-5, 5)))
    df = spark.createDataFrame(rows, "unit bigint, time bigint, x double")
    w = Window.partitionBy("unit").orderBy("time")
    w5, w4 = w.rowsBetween(-4, 0), w.rowsBetween(-3, 0)
    plain = df.select(
        "time", "unit",
        F.when(F.count("x").over(w5) == 5, F.avg("x").over(w5)).alias("roll_mean"),
        F.when(F.count("x").over(w5) == 5, F.stddev_samp("x").over(w5)).alias("roll_std"),
        (F.col("x") - F.lag("x").over(w)).alias("delta"),
        F.when(F.count("x").over(w4) == 4, (F.col("x") - F.lag("x", 3).over(w)) / 3).alias("slope"),
    ).collect()
    chunked = {}
    w_obj = windows.ChunkedWindow(["unit"], "time", 4, chunk)
    framed = w_obj.prepare(df)
    mean, std = features._rolling(w_obj, "x", 5)
    for r in w_obj.finish(framed.select(
        "unit", "time", "_chunk", "_halo", mean.alias("roll_mean"), std.alias("roll_std"),
        features._delta(w_obj, "x").alias("delta"), features._slope(w_obj, "x", 3).alias("slope"),
    )).collect():
        chunked[(r["unit"], r["time"])] = r
    assert len(chunked) == len(plain) == len(rows)
    for p in plain:
        c = chunked[(p["unit"], p["time"])]
        for name in ("roll_mean", "roll_std", "delta", "slope"):
            if p[name] is None:
                assert c[name] is None, (p, c, name)
            else:
                assert c[name] == pytest.approx(p[name], abs=1e-12), (p, c, name)


def test_last_cycle_with_small_chunks(spark):
    df = spark.createDataFrame([(1, t) for t in range(1, 40)] + [(2, 3), (2, 5)], "unit bigint, time bigint")
    got = labels.with_last_cycle(df, ["unit"], "time", "last", chunk_cycles=4)
    assert {(r["unit"], r["last"]) for r in got.collect()} == {(1, 39), (2, 5)}
    assert got.count() == 41


def base_rows(spark, n, null_at=None):
    rows = []
    for t in range(1, n + 1):
        vals = [float(t * (i + 1) % 7) + (t if c in ("s2", "s3") else 0.0) for i, c in enumerate(MEASURES)]
        if null_at == t:
            vals[MEASURES.index("s2")] = None
        rows.append((1, t, 0, *vals))
    schema = "unit bigint, time bigint, rul bigint, " + ", ".join(f"{c} double" for c in MEASURES)
    return spark.createDataFrame(rows, schema)


def test_short_unit_gives_no_features(spark):
    assert features.build_features(base_rows(spark, 4), [], carry=["rul"]).count() == 0


def test_missing_value_removes_five_rows(spark):
    out = features.build_features(base_rows(spark, 12, null_at=6), [], carry=["rul"])
    assert sorted(r["time"] for r in out.collect()) == [5, 11, 12]


def test_feature_order_has_ninety_columns_for_six_flat(spark):
    flat = ["s1", "s5", "s10", "s16", "s18", "s19"]
    out = features.build_features(base_rows(spark, 8), flat, carry=["rul"])
    assert len(out.columns) - 3 == 90
    assert out.columns[3:6] == ["op1", "op2", "op3"] and out.columns[-1] == "s21_slope"


def test_scaler_population_deviation_and_constant(spark):
    df = spark.createDataFrame([(1.0, 518.67), (2.0, 518.67), (3.0, 518.67)], "op1 double, s1 double")
    stats = scaling.fit_scaler(df, ["op1", "s1"])
    scaled = scaling.apply_scaler(df, scaling.Scaler.from_frame(stats)).collect()
    assert [r["op1"] for r in scaled] == pytest.approx([-1.224745, 0, 1.224745], abs=1e-6)
    assert all(r["s1"] == 0.0 for r in scaled)
    sd = scaling.sensor_stddev(scaling.apply_scaler(df, scaling.Scaler.from_frame(stats)), ["s1"])
    assert scaling.flat_sensor_list(sd) == ["s1"]


def test_metrics_small_cases(spark):
    df = spark.createDataFrame([(10, 12.0), (20, 18.0), (30, 34.0), (40, 40.0)], "y bigint, p double")
    m = metrics.regression_metrics(df, [], "y", "p").first()
    assert m["mae"] == pytest.approx(2) and m["rmse"] == pytest.approx(2.449490, abs=1e-6)
    assert m["r2"] == pytest.approx(0.952)
    const = spark.createDataFrame([(1, 1, 1.0), (1, 1, 1.0), (2, 1, 2.0), (2, 1, 1.0)], "g int, y bigint, p double")
    got = {r["g"]: r["r2"] for r in metrics.regression_metrics(const, ["g"], "y", "p").collect()}
    assert got == {1: 1.0, 2: 0.0}


def test_picks_low_medium_high(spark):
    from fleetwear.plans.evaluation import picks, unit_ranks

    summary = spark.createDataFrame(
        [(1, 9, 1, 3.0), (1, 9, 2, 1.0), (1, 9, 3, 4.0), (1, 9, 4, 2.0), (2, 9, 7, 5.0)],
        "model_id bigint, batch_id bigint, unit bigint, abs_error double",
    )
    got = {(r["model_id"], r["pick"]): r["unit"] for r in picks(unit_ranks(summary)).collect()}
    assert got == {(1, "low"): 2, (1, "medium"): 1, (1, "high"): 3, (2, "low"): 7, (2, "medium"): 7, (2, "high"): 7}


def test_ranked_equals_row_number(spark):
    rng = random.Random(3)
    rows = [(rng.randint(1, 4), i, rng.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, id int, v int").repartition(7)
    got = {(r["g"], r["id"]): r["rank"] for r in ranking.ranked(df, ["g"], ["v", "id"]).collect()}
    w = Window.partitionBy("g").orderBy("v", "id")
    want = {(r["g"], r["id"]): r["rn"] for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    assert got == want


def test_text_files_round_trip(spark, tmp_path):
    from fleetwear.sources.text import parse_label_lines, parse_reading_lines, quarantine_reading_lines, read_text_lines

    # Invented readings lines for the test: tabs, repeated and trailing spaces, a blank line,
    # a short row, a non-numeric token, carriage returns and negative zero.
    values = " ".join(str(float(i)) for i in range(24))
    lines = [
        f"1\t1  {values}  ",
        "",
        f"  1 2 {values}\r",
        "1 3 0.5 -0.0000",
        "1 4 n/a 2.0",
        "   ",
    ]
    readings = tmp_path / "test_a.txt"
    readings.write_text("\n".join(lines) + "\n")
    labels = tmp_path / "rul_a.txt"
    labels.write_text("54 \n184 \n  21 \t\n7")
    raw = read_text_lines(spark, str(readings)).withColumnRenamed("file", "batch_id")
    parsed = {r["time"]: r for r in parse_reading_lines(raw).collect()}
    assert sorted(parsed) == [1, 2, 3]
    assert parsed[1]["s21"] == 23.0 and parsed[2]["op1"] == 0.0 and parsed[2]["s21"] == 23.0
    assert parsed[3]["op1"] == 0.5 and parsed[3]["op2"] == 0.0 and str(parsed[3]["op2"]) == "0.0"
    assert parsed[3]["op3"] is None and parsed[3]["s21"] is None
    bad = quarantine_reading_lines(raw).collect()
    assert [(r["line_no"], r["reason"]) for r in bad] == [(5, "not_numeric")]
    got = parse_label_lines(read_text_lines(spark, str(labels)).withColumnRenamed("file", "batch_id")).collect()
    assert [(r["unit"], r["final_rul"]) for r in sorted(got, key=lambda r: r["unit"])] == [(1, 54), (2, 184), (3, 21), (4, 7)]


def test_line_numbers_across_many_splits(spark, tmp_path):
    from fleetwear.sources.text import read_text_lines

    path = tmp_path / "many.txt"
    path.write_text("".join(f"{i} {'x' * (i % 17)}\n" for i in range(1, 3001)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        lines = read_text_lines(spark, str(path))
        got = [(r["line_no"], r["line"]) for r in lines.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == 3000
    assert all(int(line.split()[0]) == n for n, line in got)


def test_file_readers_and_unit_filter(spark, tmp_path):
    from fleetwear.operators.selection import filter_units
    from fleetwear.sources.text import read_label_file, read_readings_file

    values = " ".join("1.5" for _ in range(24))
    (tmp_path / "r.txt").write_text(f"1 1 {values}\n2 1 {values}  \nbad line\n")
    (tmp_path / "l.txt").write_text("12 \n9\n")
    readings, quarantine = read_readings_file(spark, str(tmp_path / "r.txt"))
    assert readings.count() == 2 and [r["reason"] for r in quarantine.collect()] == ["not_numeric"]
    assert sorted((r["unit"], r["final_rul"]) for r in read_label_file(spark, str(tmp_path / "l.txt")).collect()) == [(1, 12), (2, 9)]
    ids = spark.createDataFrame([(2,), (2,), (5,)], "id bigint")
    assert [r["unit"] for r in filter_units(readings, ids).collect()] == [2]
    assert [r["unit"] for r in filter_units(readings, [1]).collect()] == [1]


def test_join_small_falls_back_beyond_the_bound(spark):
    from fleetwear.operators.joins import join_small

    big = spark.range(1000).withColumn("k", F.col("id") % 10)
    small = spark.range(10).withColumnRenamed("id", "k").withColumn("v", F.col("k") * 2)
    plan = lambda df: df._jdf.queryExecution().sparkPlan().toString()
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        joined = join_small(big, small, ["k"])
        assert "BroadcastHashJoin" in plan(joined)
        rows = sorted(tuple(r) for r in joined.collect())
        joined = join_small(big, small, ["k"], max_bytes=100)
        assert "BroadcastHashJoin" not in plan(joined)
        assert sorted(tuple(r) for r in joined.collect()) == rows
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_forest_layout_grows_slowly():
    from fleetwear.operators.forest import layout_partitions

    assert [layout_partitions(n) for n in (0, 5_000, 45_000, 450_000, 4_500_000, 27_000_000)] == [1, 1, 9, 12, 12, 27]
