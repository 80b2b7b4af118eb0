"""Text files read in parts by several tasks. All lines are made up for the tests."""

import gzip
import random
import re

import pytest
from pyspark.sql import functions as F

from vecframe.plans.studies import study_files_checked_load
from vecframe.sources import files as S
from vecframe.sources import lines as L
from vecframe.sources.files import land_text_files


@pytest.fixture(params=[0, 500, S._SMALL_FILE])
def small_parts(spark, monkeypatch, request):
    """Files are split every 100 bytes, so line ends fall on both sides of the cuts. No, some or all files are read whole."""
    monkeypatch.setattr(S, "_SMALL_FILE", request.param)
    kept = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for k, v in kept.items():
        spark.conf.set(k, v)


def test_lines_are_numbered_across_tasks(spark, small_parts, tmp_path):
    rng = random.Random(2)
    files = {}
    for name, ends in [("lf.txt", ["\n"]), ("in ä/cr+1 %.txt", ["\r"]), ("crlf.csv", ["\r\n"]), ("mixed", ["\n", "\r", "\r\n"])]:
        files[name] = "".join("".join(rng.choice("ab ,é") for _ in range(rng.choice([0, 0, 1, 9, 250]))) + rng.choice(ends) for _ in range(150))
    files |= {"empty": "", "open end": "a\n\nb", "one": "x\n"}
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
    want = []
    for name, text in files.items():
        found = re.split("\r\n|\r|\n", text)
        want += [(name, i, x) for i, x in enumerate(found[: -1 if not found[-1] else None], 1)]
    assert sorted(tuple(r) for r in land_text_files(spark, str(tmp_path)).collect()) == sorted(want)


def test_files_read_whole_give_the_lines_of_those_read_in_parts(spark, monkeypatch, tmp_path):
    mark = b"\xef\xbb\xbf"
    files = {"mark": mark + b"a,1\r\n" + mark + b"b", "only mark": mark, "latin": "ä\rß\x85\x0b\u00a0\n\n".encode("latin-1"), "end": b"\r\n", "x.gz": gzip.compress(b"a\nb\n")}
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)

    def read():
        return sorted(map(tuple, land_text_files(spark, str(tmp_path)).select("file_name", "line_no", F.hex(F.col("value").cast("binary"))).collect()))

    whole = read()
    monkeypatch.setattr(S, "_SMALL_FILE", 0)
    assert whole == read() and len(whole) == 8


def test_many_small_files_share_tasks(spark, tmp_path):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for i in range(1200):
        (tmp_path / f"{i}.csv").write_text(f"d{i},1,2,3\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        lines = S.read_text_lines(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() <= 1000 and lines.distinct().count() == 1200
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_records_that_do_not_fit_are_set_aside(spark, small_parts, tmp_path):
    fit = {
        "d1,1,2,3": ("d1", 1, 2, 3), '"d,""2""",1.5, -2e1 ,"3"': ('d,"2"', 1.5, -20, 3), ",,,": (None,) * 4, "d3,,  ,.5": ("d3", None, None, 0.5),
        'a"b,1,2,3': ('a"b', 1, 2, 3),
    }
    unfit = ["d4,1,2", "d5,1,2,3,4", "d6,x,2,3", 'd7,1,2,"3', '"d8,1,2,3', "d9,1 2,3,4", "d10,NaN,1,2", '"d""11,1,2,3', "{}"]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text("\n \t\n".join([*fit, *unfit]) + "\r\n\r" + unfit[0])
    rows = study_files_checked_load(spark, str(tmp_path / "in"))
    assert rows.columns == ["file_name", "id", "X1", "X2", "Y", "bad_record"]
    found = [tuple(r) for r in rows.collect()]
    assert {r[0] for r in found} == {"a.csv"}
    assert sorted((r[1:5] for r in found if r[5] is None), key=str) == sorted(fit.values(), key=str)
    assert sorted(r[5] for r in found if r[5]) == sorted([*unfit, unfit[0]])
    assert all(r[1:5] == (None,) * 4 for r in found if r[5])


def test_checked_records_bind_like_unchecked_ones(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/measure_lines.parquet")
    checked = L.study_records_checked(lines).where("bad_record IS NULL").drop("bad_record")
    assert checked.count() > 0.8 * lines.count()
    assert checked.exceptAll(L.study_records(lines).select(checked.columns)).count() == 0
    assert L.study_records_checked(lines).where(F.col("bad_record").isNotNull()).count() > 0
