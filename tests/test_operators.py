"""Generic readers, writers, column functions and UDF helpers on small inputs built here."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import patterns as R
from sluice.functions import scalars as S
from sluice.functions.udfs import flat_map_rows, map_rows, year_month
from sluice.functions.xml_columns import explode_product
from sluice.operators import aggregates as A
from sluice.operators import relational as P
from sluice.plans.landing import parse_hits
from sluice.sinks import writers as K
from sluice.sources import files as SRC
from sluice.sources import landing as LAND

AB = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])


def _write(path, text, mode="w"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode, encoding="utf-8") as f:
        f.write(text)


@pytest.fixture()
def malformed_csv(tmp_path):
    path = str(tmp_path / "bad.csv")
    _write(path, "1,x\nq,y\n3\n4,z,extra\n")
    return path


def test_csv_parse_modes(spark, malformed_csv):
    permissive = SRC.scan_csv_permissive(spark, malformed_csv, AB).collect()
    assert [(r.a, r.b, r[SRC.CORRUPT_COLUMN] is not None) for r in permissive] == [
        (1, "x", False), (None, "y", True), (3, None, True), (4, "z", True)]
    dropped = SRC.scan_csv_drop_malformed(spark, malformed_csv, AB)
    assert dropped.collect() == [Row(a=1, b="x")]
    assert dropped.count() == 1 and dropped.select("b").count() == 1
    with pytest.raises(Exception):
        SRC.scan_csv_failfast(spark, malformed_csv, AB).collect()


def test_name_file_lines_and_records(spark, tmp_path):
    _write(str(tmp_path / "names.txt"), "id name\ncity\n")
    _write(str(tmp_path / "data.csv"), "1,Ann,\n")
    df = SRC.scan_with_name_file(spark, str(tmp_path / "data.csv"), str(tmp_path / "names.txt"))
    assert df.columns == ["id", "name", "city"] and df.collect()[0].name == "Ann"
    lines = spark.createDataFrame([("1,Ann,",)], "value string")
    assert SRC.lines_to_table(lines, ["id", "name", "city"]).collect() == [Row(id="1", name="Ann", city="")]
    _write(str(tmp_path / "rec.txt"), "a\nb??c???d??")
    recs = [r.value for r in SRC.scan_records(spark, str(tmp_path / "rec.txt"), "??").collect()]
    assert recs == ["a\nb", "c", "?d"]


def test_csv_round_trip_keeps_text(spark, tmp_path):
    # Awkward values made up for the test: spaces, commas, quotes, empty text and NULL.
    rows = [("  lead", 'say "hi", ok', 1.5), ("", None, 0.1), ("é ü", "trail  ", None)]
    df = spark.createDataFrame(rows, "a string, b string, c double")
    path = str(tmp_path / "out")
    K.write_csv(df, path, mode="overwrite")
    back = SRC.scan_csv(spark, path, "a string, b string, c double", header=True)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_save_modes_and_partitioned_and_typed(spark, tmp_path):
    df = spark.range(5).withColumn("d", F.lit(dt.date(2024, 1, 1)) + F.col("id").cast("int") % 2)
    target = str(tmp_path / "t")
    K.write_with_mode(df, target, "parquet", "errorifexists")
    K.write_with_mode(df, target, "parquet", "append")
    assert spark.read.parquet(target).count() == 10
    K.write_with_mode(df, target, "parquet", "ignore")
    assert spark.read.parquet(target).count() == 10
    with pytest.raises(Exception):
        K.write_with_mode(df, target, "parquet", "errorifexists")
    part = str(tmp_path / "p")
    K.write_partitioned(df, part, ["d"])
    pruned = spark.read.parquet(part).where("d = DATE'2024-01-02'")
    assert pruned.count() == 2
    assert "PartitionFilters: [isnotnull(d" in pruned._jdf.queryExecution().executedPlan().toString()
    K.write_parquet(df, str(tmp_path / "g"), codec="gzip")
    typed = SRC.scan_typed(spark, str(tmp_path / "g"), T.StructType(
        [T.StructField("id", T.DecimalType(38, 0)), T.StructField("d", T.DateType())]))
    assert typed.schema["id"].dataType == T.DecimalType(38, 0)
    with pytest.raises(ValueError):
        SRC.scan_typed(spark, str(tmp_path / "g"), T.StructType([T.StructField("zz", T.LongType())]))


def test_filters_are_pushed_to_the_scan(spark, sf001):
    df = spark.read.parquet(f"{sf001}/invoice_lines.parquet")
    plan = P.filter_rows(df.select("InvoiceNo", "UnitPrice"), "UnitPrice > 600") \
        ._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(UnitPrice), GreaterThan(UnitPrice,600.0)]" in plan
    assert "ReadSchema: struct<InvoiceNo:string,UnitPrice:double>" in plan


def test_relational_helpers(spark):
    df = spark.createDataFrame([("US", "CA", 5), ("US", None, 2), ("MX", "US", None)],
                               "dest string, origin string, n long")
    assert P.drop_nulls(df, "any").count() == 1 and P.drop_nulls(df, "all").count() == 3
    assert P.fill_nulls(df, {"origin": "?"}).where("origin = '?'").count() == 1
    assert P.require_not_null(df, "n").count() == 2
    assert P.cast_columns(spark.createDataFrame([("1.7",), ("x",), ("3",)], "v string"),
                          {"v": "int"}).collect() == [Row(v=None), Row(v=None), Row(v=3)]
    flagged = P.flag_and_filter(df, "big", F.col("n") > 3)
    assert flagged.collect() == [Row(dest="US", origin="CA", n=5, big=True)]
    assert P.filter_membership(df, "dest", ["US"], [F.col("origin").contains("C")]).count() == 1
    diff = P.table_diff(df, df.limit(1)).groupBy("_side").count().collect()
    assert {r["_side"]: r["count"] for r in diff} == {"missing": 2}
    assert P.table_diff(df, df.repartition(3)).count() == 0 and P.table_diff(df.limit(0), df.limit(0)).count() == 0
    assert P.union_rows(df, df).count() == 6
    profile = P.partition_profile(spark.range(0, 100, 1, 4)).collect()
    assert sorted(r.rows for r in profile) == [25, 25, 25, 25]
    assert P.coalesce_partitions(spark.range(0, 100, 1, 4), 2).rdd.getNumPartitions() == 2
    with P.cached(df) as c:
        assert c.count() == 3 and c.is_cached
    assert not df.is_cached


def test_regex_functions_on_dates(spark):
    df = spark.createDataFrame([(1, "a 2020-03-04 b 2021-12-01"), (2, "2004-01-20"), (3, None),
                                (4, ""), (5, "none")], "id long, text string")
    out = {r.id: r for r in R.match_groups(df, "text", R.ISO_DATE, ["y", "m", "d"]).select(
        "id", "y", "m", "d",
        R.find_first("text", R.ISO_DATE).alias("first"),
        R.find_all_groups("text", R.ISO_DATE, 1).alias("years"),
        R.find_all("text", R.ISO_DATE).alias("all"),
        R.redact_matches("text", R.ISO_DATE, "XXXX-XX-XX").alias("red"),
        R.keep_group("text", R.ISO_DATE, 1).alias("keep")).collect()}
    assert (out[1].y, out[2].y, out[2].m, out[2].d) == (None, "2004", "01", "20")
    assert out[1].first == "2020-03-04" and out[5].first is None and out[3].first is None
    assert out[1].years == ["2020", "2021"] and out[4].years == []
    assert out[1].all == ["2020-03-04", "2021-12-01"]
    assert out[1].red == "a XXXX-XX-XX b XXXX-XX-XX" and out[1].keep == "a 2020 b 2021"
    keys = spark.createDataFrame([("hit_data_2024-01-01.tsv.gz",), ("hit_dataX2024.tsv.gz",),
                                  ("hit_data_1.tsv.gz.partial",)], "k string")
    assert [r[0] for r in keys.select(R.file_key("k", "hit_data_", ".tsv.gz")).collect()] == [
        "2024-01-01", None, None]


def test_date_scalars(spark):
    df = spark.createDataFrame([("2017-12-11", "2017-20-12", "2024-03-15 10:00", "20240315")],
                               "a string, b string, ts string, short string")
    r = df.select(
        S.parse_date("a", "yyyy-dd-MM").alias("a"), S.parse_date("b", "yyyy-dd-MM").alias("b"),
        S.months_apart(F.lit("2016-01-01").cast("date"), F.lit("2017-05-22").cast("date")).alias("m"),
        S.days_between(F.date_sub(F.current_date(), 7), F.current_date()).alias("d"),
        year_month("ts").alias("ym"), year_month("ts", use_udf=True).alias("ym_udf"),
        year_month("short").alias("s"), year_month("short", use_udf=True).alias("s_udf"),
    ).collect()[0]
    assert (r.a, r.b) == (dt.date(2017, 11, 12), dt.date(2017, 12, 20))
    assert r.m == pytest.approx(-16.67741935) and r.d == -7
    assert r.ym == r.ym_udf == "202403" and r.s == r.s_udf == "20240315"
    stamped = S.stamp_now(df).select("current_date", "current_ts").collect()[0]
    assert abs(stamped.current_ts.replace(tzinfo=None) - dt.datetime.now()) < dt.timedelta(days=1)
    assert abs(stamped.current_date - stamped.current_ts.date()) <= dt.timedelta(days=1)
    packed = S.pack_struct(df, "both", ["ts", "short"]).select("both").first()[0]
    assert packed.asDict() == {"ts": df.first().ts, "short": df.first().short}


def test_event_time_rules(spark):
    df = spark.createDataFrame([("2025-03-01 10:00:00",), ("2025-03-01T10:00:00Z",),
                                ("2025-02-30 10:00:00",), ("soon",), ("2025-03-01 24:00:00",)],
                               "date_time string")
    loose = [r.times for r in S.with_event_time(df).collect()]
    assert loose[:2] == [dt.datetime(2025, 3, 1, 10), dt.datetime(2025, 3, 1, 10)]
    assert loose[2:] == [None, None, None]
    strict = [r[0] for r in df.select(S.parse_event_time("date_time", False)).collect()]
    assert strict[1] is None
    epochs = df.select(S.epoch_seconds("date_time").alias("e")).withColumn(
        "t", S.epoch_to_text("e")).collect()
    assert epochs[0].e == 1740823200 and epochs[0].t == "2025-03-01 10:00:00"


def test_udf_surface(spark):
    df = spark.createDataFrame([(1, "a b"), (2, ""), (3, None)], "id long, text string")
    mapped = map_rows(df, lambda r: {"id": r["id"], "n": len(r["text"] or "")}, "id long, n long")
    assert sorted(tuple(r) for r in mapped.collect()) == [(1, 3), (2, 0), (3, 0)]

    big = spark.createDataFrame([(2**53 + 1,), (None,)], "n long")
    assert {r.n for r in map_rows(big, lambda r: r, "n long").collect()} == {2**53 + 1, None}

    def words(text):
        for w in (text or "").split(" "):
            if w:
                yield (w,)

    flat = flat_map_rows(df, words, ["text"], "word string")
    assert sorted((r.id, r.word) for r in flat.collect()) == [(1, "a"), (1, "b")]


def test_aggregate_helpers(spark):
    df = spark.createDataFrame([("x", 1, 2.0), ("x", 1, 2.0), ("x", 4, 8.0), ("y", 5, None)],
                               "k string, q int, p double")
    assert {r.k: r.q_sum_distinct for r in A.sums(df, "q", "k").collect()} == {"x": 5, "y": 5}
    corr = {r.k: r.corr for r in A.correlation(df, "q", "p", "k").collect()}
    assert corr["x"] == pytest.approx(1.0) and corr["y"] is None
    const = spark.createDataFrame([("z", 3), ("z", 3)], "k string, q int")
    moments = A.shape_moments(const, "q", "k").collect()[0]
    assert moments.skewness is None and moments.kurtosis is None
    pairs = A.group_aggregate(df, "k", [("q", "avg"), ("q", "stddev_pop")])
    assert pairs.columns == ["k", "q_avg", "q_stddev_pop"]
    roll = A.rollup_totals(df, ["k"], F.sum("q"), "t").collect()
    assert sorted((r.k, r.level, r.t) for r in roll if r.level == 1) == [(None, 1, 11)]


def test_explode_product_equals_explode_then_distinct(spark):
    df = spark.createDataFrame([(1, ["a", "a", "b"], ["x", "y"]), (2, [], ["x"]),
                                (3, ["c"], ["z", "z"])], "id long, p array<string>, q array<string>")
    fast = explode_product(df, ["p", "q"]).collect()
    slow = df.withColumn("p", F.explode("p")).withColumn("q", F.explode("q")).distinct().collect()
    assert sorted(map(tuple, fast)) == sorted(map(tuple, slow))


def test_landing_from_files_matches_tables(spark, tmp_path):
    # A landing area made up for the test: two layouts, a missing header, a partial upload.
    data, heads = tmp_path / "hits", tmp_path / "headers"
    os.makedirs(data), os.makedirs(heads)
    with gzip.open(data / "hit_data_20240101-1.tsv.gz", "wt", encoding="utf-8") as f:
        f.write("2024-01-01 15:00:00\tv1\tb1\n\n2024-01-01 16:00:00\tv2\t\n")
    with gzip.open(data / "hit_data_20240102-1.tsv.gz", "wt", encoding="utf-8") as f:
        f.write("c1\tb2\t2024-01-01 12:30:00\textra\n")
    with gzip.open(data / "hit_data_20240103-1.tsv.gz", "wt", encoding="utf-8") as f:
        f.write("2024-01-03 00:00:00\tv9\tb9\n")
    _write(str(data / "hit_data_20240102-1.tsv.gz.partial"), "junk")
    _write(str(heads / "column_headers_20240101-1.tsv"), "date_time\tvisitor_id\nbrowser\n")
    _write(str(heads / "column_headers_20240102-1.tsv"), "carrier\tbrowser\tdate_time\r\n")
    listing = LAND.landing_listing(spark, str(data), str(heads))
    hits = parse_hits(listing, LAND.header_texts(spark, str(heads)),
                      LAND.data_lines(spark, str(data)), columns=("date_time", "visitor_id",
                                                                  "browser", "carrier"))
    got = sorted(((r.file_key, r.visitor_id, r.browser, r.carrier, r.dateof)
                  for r in hits.collect()), key=repr)
    assert got == [
        ("20240101-1", "v1", "b1", None, dt.date(2024, 1, 1)),
        ("20240101-1", "v2", None, None, dt.date(2024, 1, 1)),
        ("20240102-1", None, "b2", "c1", dt.date(2024, 1, 1)),
    ]
    assert listing.where("object_key LIKE '%.partial'").count() == 1


def test_remaining_readers(spark, tmp_path):
    # An XML file made up for the test, with a leading-zero code that must stay text.
    _write(str(tmp_path / "x" / "orders.xml"),
           "<orders><order><id>1</id><code>007</code></order><order><id>2</id></order></orders>")
    xml = SRC.scan_xml(spark, str(tmp_path / "x"), "order", "id long, code string")
    assert sorted(map(tuple, xml.collect())) == [(1, "007"), (2, None)]
    series = SRC.generate_series(spark, 1, 100, partitions=4)
    assert series.count() == 100 and series.agg(F.min("idx"), F.max("idx")).first() == (0, 99)
    _write(str(tmp_path / "l" / "a" / "one.tsv"), "x")
    _write(str(tmp_path / "l" / "b" / "two.tsv"), "yy")
    _write(str(tmp_path / "l" / "b" / "skip.txt"), "z")
    listed = SRC.list_files(spark, str(tmp_path / "l"), "*.tsv")
    assert sorted((r.name, r.size_bytes) for r in listed.collect()) == [("one.tsv", 1), ("two.tsv", 2)]
    text = SRC.scan_text(spark, str(tmp_path / "l" / "b" / "two.tsv")).collect()
    assert text[0].value == "yy" and text[0].file_name == "two.tsv"
    inferred = SRC.scan_csv_inferred(spark, str(tmp_path / "l" / "a" / "one.tsv"))
    assert inferred.columns == ["_c0"]


def test_projection_helpers(spark):
    df = spark.createDataFrame([("US", "CA", 5)], "dest string, origin string, n long")
    assert P.select_columns(df, "dest", F.col("n"), "n * 2 AS twice").columns == [
        "dest", "n", "twice"]
    assert P.select_expressions(df, "*", "n > 3 AS big").first().big is True
    assert P.add_columns(df, one=F.lit(1)).columns[-1] == "one"
    assert P.rename_columns(df, {"dest": "to"}).columns[0] == "to"
    assert P.drop_columns(df, "origin", "n").columns == ["dest"]
    nested = spark.createDataFrame([({"reason": ["a", "b"]},)], "r struct<reason: array<string>>")
    assert P.select_nested(nested, "r.reason").first().r_reason == ["a", "b"]
    assert P.repartition_rows(df, 3, ["dest"]).rdd.getNumPartitions() == 3
    assert P.sort_rows(spark.createDataFrame([(2,), (None,), (1,)], "v int"),
                       F.col("v").desc_nulls_last()).collect() == [Row(v=2), Row(v=1), Row(v=None)]
    assert P.take_rows(spark.range(10), 3, [F.col("id").desc()]).collect() == [
        Row(id=9), Row(id=8), Row(id=7)]
    assert K.query_view(spark, df, "routes_view", "SELECT count(*) AS c FROM routes_view").first().c == 1


def test_simple_aggregates_and_ranks(spark):
    from sluice.operators.windows import dense_rank_rows, rank_rows

    df = spark.createDataFrame([("x", 1), ("x", 1), ("x", 4), ("y", None)], "k string, q int")
    assert A.distinct_rows(df, "k").count() == 2
    assert {r.k: (r.q_min, r.q_max) for r in A.min_max(df, "q", "k").collect()} == {
        "x": (1, 4), "y": (None, None)}
    assert {r.k: r.q_avg for r in A.average(df, "q", "k").collect()} == {"x": 2.0, "y": None}
    assert {r.k: r.q_count for r in A.group_count(df, "k", "q").collect()} == {"x": 3, "y": 0}
    ranked = dense_rank_rows(rank_rows(df, ["k"], [F.col("q").desc()]), ["k"], [F.col("q").desc()])
    assert sorted((r.k, r.q, r.rank, r.dense_rank) for r in ranked.where("k = 'x'").collect()) == [
        ("x", 1, 2, 2), ("x", 1, 2, 2), ("x", 4, 1, 1)]
    disp = A.dispersion(df, "q", "k").where("k = 'x'").first()
    assert disp.var_pop == pytest.approx(2.0) and disp.var_samp == pytest.approx(3.0)
    quant = A.approx_quantiles(spark.range(1, 101), "id", [0.5]).first()
    assert quant.prob == 0.5 and abs(quant.value - 50) <= 1


def test_tsv_with_quoting_off_keeps_stray_quotes(spark, tmp_path):
    # Lines made up for the test: a stray quote in the first field of a gzip TSV file.
    path = tmp_path / "t" / "hits.tsv.gz"
    os.makedirs(path.parent)
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write('"quoted start\tb1\tc1\nplain\tb2\tc2\n')
    schema = "a string, b string, c string"
    off = SRC.scan_tsv(spark, str(path.parent), schema, quote="")
    assert sorted(map(tuple, off.collect())) == [('"quoted start', "b1", "c1"), ("plain", "b2", "c2")]
    default = SRC.scan_tsv(spark, str(path.parent), schema).collect()
    assert len(default) != 2 or default[0].b != "b1"
