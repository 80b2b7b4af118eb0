"""Degenerate inputs, dirty lines and schema binding: undefined results are null and a bad
group never fails a job."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from test_recorded_values import land
from vecframe.operators import regression as R
from vecframe.operators import stats
from vecframe.operators.relational import SchemaMismatch, conform_schema, latest_versions
from vecframe.plans import labeled, pairs, people, studies
from vecframe.sources import files


def rows_by(df, key):
    return {r[key]: r for r in df.collect()}


def test_fits_are_null_for_degenerate_files(spark):
    pair_lines = (
        [("const.txt", i, f"3 {i}") for i in range(1, 6)]  # constant x
        + [("one.txt", 1, "1 2")]  # a single row
        + [("empty.txt", 1, "x ?"), ("empty.txt", 2, "")]  # nothing numeric
        + [("far.txt", i, f"{1e9 + x} {2 * x + 1}") for i, x in enumerate([1, 2, 3, 4, 5], 1)]
    )
    folder = land(spark, {"pair_lines": pair_lines})
    m = rows_by(pairs.pair_ols_by_file(spark, folder), "file_name")
    assert m["const.txt"].weights is None and m["const.txt"].intercept is None
    assert m["one.txt"].weights is None
    assert m["empty.txt"].n == 0 and m["empty.txt"].weights is None
    # Centred moments keep a fit exact when x sits far from zero.
    assert m["far.txt"].weights[0] == pytest.approx(2.0, rel=1e-9)
    gd = rows_by(pairs.pair_gd_fit(spark, folder), "file_name")
    assert gd["empty.txt"].weights is None and gd["empty.txt"].converged is False


def test_two_predictor_fit_rejects_collinear_and_tiny_files(spark):
    lines = [("col.csv", i, f"d{i},{i},{2 * i},{3 * i + 1}") for i in range(1, 8)]
    lines += [("two.csv", 1, "d1,1,2,3"), ("two.csv", 2, "d2,2,1,5")]
    lines += [("nulls.csv", 1, "d1,1,,3"), ("nulls.csv", 2, ",,,")]
    folder = land(spark, {"measure_lines": lines})
    fits = rows_by(studies.study_ols_two(spark, folder), "file_name")
    assert fits["col.csv"].weights is None
    assert fits["two.csv"].weights is None
    assert fits["nulls.csv"].n == 0
    chk = rows_by(studies.study_collinearity_check(spark, folder), "file_name")
    assert chk["col.csv"].near_singular is True
    assert chk["nulls.csv"].det_ratio is None and chk["nulls.csv"].near_singular is True
    three = rows_by(studies.study_ols_three(spark, folder), "file_name")
    assert three["col.csv"].weights is None
    mse = rows_by(studies.study_fit_mse(spark, folder), "file_name")
    assert mse["col.csv"].mse is None


def test_correlation_of_constant_is_null_not_an_error(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, y double")
    r = df.agg(stats.correlation("x", "y").alias("r")).first().r
    assert r is None


def test_statistics_of_no_rows_and_one_row(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", None)], "g string, x double")
    out = rows_by(df.groupBy("g").agg(*stats.describe("x")), "g")
    assert out["a"].stddev is None and out["a"].mean == 1.0
    assert out["b"].n == 0 and out["b"].mean is None and out["b"].norm is None


def test_transforms_keep_null_group_keys(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("k", 2.0), ("k", 2.0)], "g string, x double")
    out = stats.standardize(stats.center(df, ["x"], ["g"]), ["x"], ["g"]).collect()
    null_group = sorted(r.c_x for r in out if r.g is None)
    assert null_group == [-1.0, 1.0]
    assert all(r.z_x is None for r in out if r.g == "k")  # sd 0


def test_people_text_lines(spark):
    # Made-up people lines with the kinds of damage seen in landing files.
    lines = [
        ("p.txt", 1, "Ann, 29"),
        ("p.txt", 2, "Bob,30"),
        ("p.txt", 3, ""),
        ("p.txt", 4, ",,"),
        ("p.txt", 5, "Cy, thirty"),
        ("p.txt", 6, "Dee"),
        ("p.txt", 7, " , 40"),
        ("p.txt", 8, "Eve, 41, x"),
        ("p.txt", 9, "Fay,\t-3 "),
        ("p.txt", 10, "Gus, 99999999999999999999"),
        ("p.csv", 1, "name,age"),
    ]
    folder = land(spark, {"person_lines": lines})
    typed = rows_by(people.people_text_load(spark, folder), "line_no")
    assert set(typed) == {1, 2, 5, 6, 7, 8, 9, 10}
    assert typed[1].age == 29 and typed[2].age == 30 and typed[5].age is None
    assert typed[7].name == " " and typed[9].age == -3 and typed[10].age is None
    reasons = rows_by(people.people_text_quarantine(spark, folder), "line_no")
    assert {k: v.reason for k, v in reasons.items()} == {
        1: None, 2: None, 5: "age", 6: "short", 7: "name", 8: "extra", 9: None, 10: "age"
    }


def test_people_csv_header_binding(spark):
    # Made-up CSV files: one with the header fields swapped, one with a quoted comma.
    lines = [
        ("a.csv", 1, "age,name"),
        ("a.csv", 2, "Ann,31"),
        ("a.csv", 3, ""),
        ("b.csv", 1, "name,age"),
        ("b.csv", 2, '"Lee, Jo",45'),
        ("b.csv", 3, "Max, 7"),
        ("b.csv", 4, ",,"),
    ]
    folder = land(spark, {"person_lines": lines})
    pos = sorted(people.people_csv_header_load(spark, folder).collect(), key=lambda r: (r.file_name, str(r.name)))
    assert [(r.file_name, r.name, r.age) for r in pos] == [
        ("a.csv", "Ann", 31),
        ("b.csv", "Lee, Jo", 45),
        ("b.csv", "Max", None),
        ("b.csv", None, None),
    ]
    by_header = {(r.file_name, r.age): r.name for r in people.people_csv_all_strings(spark, folder).collect()}
    assert by_header[("a.csv", "Ann")] == "31"
    assert by_header[("b.csv", "45")] == "Lee, Jo"
    assert by_header[("b.csv", " 7")] == "Max"


def test_people_json_lines(spark):
    # Made-up JSON lines, including a cut-off object.
    lines = [
        ("j.json", 1, '{"name":"A","age":31}'),
        ("j.json", 2, '{"age":"31","name":"B"}'),
        ("j.json", 3, '{"name":"C","age":30.5,"email":"c@x.test"}'),
        ("j.json", 4, '{"name":"D","age":null}'),
        ("j.json", 5, '{"name":"E"'),
        ("j.json", 6, "   "),
        ("j.json", 7, '{"age":51}'),
    ]
    folder = land(spark, {"person_json": lines})
    rows = rows_by(people.people_json_load(spark, folder), "line_no")
    assert set(rows) == {1, 2, 3, 4, 5, 7}
    assert rows[1].age == 31 and rows[2].age is None and rows[3].age is None
    assert rows[3].email == "c@x.test" and rows[5].bad_line is True and rows[1].bad_line is False
    over = people.people_json_over_50(spark, folder).collect()
    assert [(r.line_no, r.name, r.age) for r in over] == [(7, None, 51)]
    counts = {r.age: r.n for r in people.people_json_age_counts(spark, folder).collect()}
    assert counts == {31: 1, None: 4, 51: 1}
    schema = {r.field: (r.type, r.position) for r in people.people_json_schema(spark, folder).collect()}
    assert schema == {"age": ("string", 1), "email": ("string", 2), "name": ("string", 3)}
    status = one_status(people.people_json_conform(spark, folder))
    assert status == ("rejected", 5)


def one_status(df):
    (r,) = df.collect()
    return r.status, r.n_objects


def test_pair_and_labeled_line_parsing(spark):
    pts = land(
        spark,
        {
            "pair_lines": [("p.txt", 1, "1.5 2"), ("p.txt", 2, "3  4"), ("p.txt", 3, "5\t6"), ("p.txt", 4, "7"), ("p.txt", 5, "")],
            "labeled_lines": [("l.data", 1, "1.0,2 3"), ("l.data", 2, "2.0"), ("l.data", 3, "x,1 ?"), ("l.data", 4, "")],
        },
    )
    p = rows_by(pairs.pair_points_parse(spark, pts), "line_no")
    assert (p[1].label, p[1].features) == (2.0, [1.5])
    assert (p[2].label, p[2].features) == (None, [3.0])
    assert (p[3].label, p[3].features) == (None, [None])
    assert (p[4].label, p[4].features) == (None, [7.0])
    assert 5 not in p
    lab = rows_by(labeled.labeled_points_parse(spark, pts), "line_no")
    assert (lab[1].label, lab[1].features) == (1.0, [2.0, 3.0])
    assert (lab[2].label, lab[2].features) == (2.0, None)
    assert (lab[3].label, lab[3].features) == (None, [1.0, None])


def test_binding_all_string_columns_is_rejected(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("width", T.DoubleType())])
    strings = spark.createDataFrame([("1", "2.5")], "id string, width string")
    with pytest.raises(SchemaMismatch):
        conform_schema(strings, schema)
    with pytest.raises(SchemaMismatch):
        conform_schema(spark.createDataFrame([(1,)], "id long"), schema)
    widened = conform_schema(spark.createDataFrame([(1, 2)], "id int, width int"), schema)
    assert widened.schema == schema


def test_csv_round_trip_keeps_nulls_and_spaces(spark, tmp_path):
    schema = T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("w", T.DoubleType()), T.StructField("m", T.StringType())]
    )
    df = spark.createDataFrame([(1, 2.5, " Wood "), (2, None, None), (3, -1.0, "")], schema)
    path = str(tmp_path / "csv")
    files.write_csv(df, path)
    back = sorted(files.read_csv(spark, path, schema).collect())
    assert back == sorted(df.collect())
    as_strings = files.read_csv(spark, path)
    assert all(isinstance(f.dataType, T.StringType) for f in as_strings.schema.fields)
    with pytest.raises(SchemaMismatch):
        conform_schema(as_strings, schema)


def test_model_table_round_trip(spark, tmp_path):
    model = spark.createDataFrame(
        [("a", 3, 1.5, [2.0, -1.0]), ("b", 0, None, None)], "file_name string, n long, intercept double, weights array<double>"
    )
    back = files.save_model(model, str(tmp_path / "m"))
    assert sorted(back.collect()) == sorted(model.collect())


def test_latest_versions_ignore_arrival_order(spark):
    rows = [
        (1, 10, "2025-01-01", 5.0, "2025-01-02 00:00:00"),
        (1, 10, "2025-01-01", 7.0, "2025-01-03 00:00:00"),  # correction
        (1, 10, "2025-01-01", 5.0, "2025-01-02 00:00:00"),  # repeat
        (2, None, None, None, "2025-01-01 00:00:00"),
        (2, 11, "2025-01-01", 1.0, "2025-01-01 00:00:00"),  # tie: greater amount wins
    ]
    df = spark.createDataFrame(rows, "id long, c long, d string, amount double, ts string").withColumn(
        "ts", F.col("ts").cast("timestamp_ntz")
    )
    out = rows_by(latest_versions(df, "id", ["ts", "amount", "c", "d"]), "id")
    assert out[1].amount == 7.0 and out[2].amount == 1.0 and out[2].c == 11
    shuffled = latest_versions(df.orderBy(F.rand(7)).repartition(3), "id", ["ts", "amount", "c", "d"])
    assert sorted(shuffled.collect()) == sorted(out.values())


def test_moments_of_arrays_match_fixed_columns(spark):
    rows = [("g", float(i), [float(i % 3), float(i * i % 5)]) for i in range(12)]
    df = spark.createDataFrame(rows, "g string, y double, f array<double>")
    a = R.ols_general(R.moments_of_arrays(df, "y", "f", ["g"]), ["g"]).first()
    cols = df.select("g", "y", F.col("f")[0].alias("f0"), F.col("f")[1].alias("f1"))
    b = R.ols(cols, "y", ["f0", "f1"], ["g"]).first()
    assert a.intercept == pytest.approx(b.intercept, rel=1e-9)
    assert a.weights == pytest.approx(b.weights, rel=1e-9)


def test_label_function_forms_agree(spark):
    from vecframe.functions import udfs
    from vecframe.functions.scalar import datetime_label

    df = spark.createDataFrame(
        [("2025-01-01", "10:30", "UTC"), (None, "10:30", None), ("2025/01/02", None, " pst")],
        "date string, time string, tz string",
    )
    udfs.register_datetime_label(spark)
    df.createOrReplaceTempView("label_rows")
    by_sql = [r[0] for r in spark.sql("SELECT dt_label(date, time, tz) FROM label_rows").collect()]
    by_expr = [r[0] for r in df.select(datetime_label("date", "time", "tz")).collect()]
    by_pandas = [r[0] for r in df.select(udfs.datetime_label_vectorized("date", "time", "tz")).collect()]
    assert [r[0] for r in df.select(udfs.datetime_label_arrow("date", "time", "tz")).collect()] == by_pandas
    assert by_sql == by_expr == by_pandas == ["2025-01-01 10:30 UTC", "null 10:30 null", "2025/01/02 null  pst"]


def test_merging_in_batches_gives_the_same_table(spark, sf001):
    from vecframe.operators.relational import merge_latest
    from vecframe.plans.purchases import PURCHASE_COLUMNS, VERSION_ORDER, effective_purchases
    from vecframe.storage import read_table

    raw = read_table(spark, sf001, "purchases").select(*PURCHASE_COLUMNS)
    whole = effective_purchases(raw)
    a = raw.where(F.abs(F.xxhash64("purchase_id", "ingested_at")) % 3 == 0)
    b = raw.where(F.abs(F.xxhash64("purchase_id", "ingested_at")) % 3 != 0)
    in_two = merge_latest(merge_latest(None, b, "purchase_id", VERSION_ORDER), a, "purchase_id", VERSION_ORDER)
    again = merge_latest(in_two, raw, "purchase_id", VERSION_ORDER)
    assert whole.exceptAll(in_two).count() == 0 and in_two.exceptAll(whole).count() == 0
    assert again.exceptAll(whole).count() == 0 and again.count() == whole.count()
    assert whole.count() == raw.select("purchase_id").distinct().count()


def test_file_readers_round_trip(spark, tmp_path):
    # Made-up people rows written as files, then read back with each reader.
    people = spark.createDataFrame([("Ann", 29), ("Bob", None), ("Cy", 56)], "name string, age long")
    csv_dir = str(tmp_path / "csv")
    people.coalesce(1).write.option("header", "false").csv(csv_dir)
    back = files.read_csv_headerless(spark, csv_dir, people.schema)
    assert sorted(back.collect(), key=lambda r: r.name) == sorted(people.collect(), key=lambda r: r.name)

    json_dir = str(tmp_path / "json")
    people.coalesce(1).write.json(json_dir)
    inferred = files.read_json(spark, json_dir)
    assert inferred.columns == ["age", "name"]  # inferred columns come back in name order
    assert sorted((r.name, r.age) for r in inferred.collect()) == [("Ann", 29), ("Bob", None), ("Cy", 56)]

    text_dir = tmp_path / "text"
    text_dir.mkdir()
    (text_dir / "people.txt").write_text("Ann, 29\n\nBob, 30\n")
    lines = files.read_text_lines(spark, str(text_dir))
    assert [r.value for r in lines.collect()] == ["Ann, 29", "", "Bob, 30"]
    assert all(r.file_name.endswith("people.txt") for r in lines.collect())


def test_number_in_order_is_dense_across_partitions(spark):
    from vecframe.operators.relational import number_in_order

    keys = [f"k{i:04d}" for i in range(500)]
    df = spark.createDataFrame([(k,) for k in reversed(keys)], "key string").repartition(7)
    got = {r.key: r.position for r in number_in_order(df, "key").collect()}
    assert got == {k: i + 1 for i, k in enumerate(keys)}


def test_study_lines_bind_by_position(spark):
    from vecframe.sources import lines as L

    df = spark.createDataFrame(
        [("s.csv", 1, "d1,1,2,3,4,5"), ("s.csv", 2, "d2, 7 ,x,"), ("s.csv", 3, "d3"), ("s.csv", 4, '"d,4",1,2,3'), ("s.csv", 5, "  ")],
        "file_name string, line_no int, value string",
    )
    got = {r.line_no: (r.id, r.X1, r.X2, r.Y) for r in L.study_records(df).collect()}
    assert got == {
        1: ("d1", 1.0, 2.0, 3.0),  # extra cells ignored
        2: ("d2", 7.0, None, None),  # padded number read, junk and empty cells null
        3: ("d3", None, None, None),  # missing cells null
        4: ("d,4", 1.0, 2.0, 3.0),  # a quoted id may hold a comma
    }


def test_scoring_and_unscaling_keep_null_groups(spark):
    rows = [(None, 1.0, 2.0), (None, 2.0, 4.1), (None, 3.0, 5.9), ("k", 1.0, 1.0), ("k", 2.0, 3.0), ("k", 4.0, 7.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double").withColumn("f", F.array("x"))
    model = R.ols(df, "y", ["x"], ["g"])
    scored = R.predict(df, model, "f", ["g"]).collect()
    assert all(r.prediction is not None for r in scored)
    stats_df = spark.createDataFrame([(None, [2.0], [1.0]), ("k", [0.0], [2.0])], "g string, mean array<double>, sd array<double>")
    raw = {r.g: r for r in R.unscale_coefficients(model, stats_df, ["g"]).collect()}
    assert raw[None].weights is not None and raw["k"].weights is not None


def test_text_after_a_json_object_makes_the_line_bad(spark):
    # Made-up JSON lines.
    df = spark.createDataFrame(
        [("j.json", 1, '{"name":"A","age":1} x'), ("j.json", 2, ' {"name":"B","age":2}\t'), ("j.json", 3, '{"a":1} {"b":2}')],
        "file_name string, line_no int, value string",
    )
    from vecframe.sources import lines as L

    got = {r.line_no: (r.bad_line, r.age) for r in L.people_json(df).collect()}
    assert got[1] == (True, None)
    assert got[2] == (False, 2)
