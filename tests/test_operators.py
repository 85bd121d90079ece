import hashlib

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wardtally.functions.expressions import concat_lenient, join_text, result_link
from wardtally.operators.aggregates import agg_distinct_text, any_flags, first_label
from wardtally.operators.filters import exclude_code_keep_null, exclude_ilike, exclude_like, require_non_blank
from wardtally.operators.projections import project_conform, union_branches


def test_project_conform_and_union(spark):
    schema = StructType([StructField("id", LongType()), StructField("label", StringType()),
                         StructField("note", StringType())])
    a = spark.createDataFrame([(1, "x")], "id int, label string")
    b = spark.createDataFrame([("y", 2)], "label string, id bigint")
    out = union_branches(a, project_conform(b, schema, {"note": "fixed"}), schema=schema)
    assert out.schema == schema or [f.dataType for f in out.schema] == [f.dataType for f in schema]
    assert sorted(map(tuple, out.collect())) == [(1, "x", None), (2, "y", "fixed")]


def test_text_helpers(spark):
    df = spark.createDataFrame([("a", None, 3), (None, None, None)], "x string, y string, n int")
    rows = df.select(concat_lenient("x", "y", "n").alias("c"),
                     join_text(", ", ["x", "y"]).alias("j"),
                     join_text("-", ["x", "y"], keep_empty=True).alias("k")).collect()
    assert [tuple(r) for r in rows] == [("a3", "a", "a-"), ("", "", "-")]


def test_like_filters_drop_null(spark):
    df = spark.createDataFrame([("TEST A",), ("test a",), (None,), ("Khám SỨC KHỎE",)], "name string")
    assert [r.name for r in exclude_like(df, "name", "%TEST%").collect()] == ["test a", "Khám SỨC KHỎE"]
    assert [r.name for r in exclude_ilike(df, "name", "%khám sức khỏe%").collect()] == ["TEST A", "test a"]


def test_code_and_blank_filters(spark):
    df = spark.createDataFrame([(0, " "), (7, "0909"), (None, ""), (1, None)], "status int, phone string")
    assert [r.status for r in exclude_code_keep_null(df, "status", 0).collect()] == [7, None, 1]
    assert [r.phone for r in require_non_blank(df, "phone").collect()] == ["0909"]


def test_result_link_encoders(spark):
    df = spark.createDataFrame([(123,)], "patient_id bigint")
    link = df.select(result_link("patient_id", "u=")).first()[0]
    assert link == "u=" + hashlib.sha256(b"123").hexdigest()
    upper = df.select(result_link("patient_id", "u=", lambda c: F.upper(c.cast("string")))).first()[0]
    assert upper == "u=123"


def test_membership_flags_and_labels(spark):
    df = spark.createDataFrame([(1, 65), (1, 3), (2, None), (3, 4)], "visit_id bigint, room int")
    flags = any_flags(df, "visit_id", {"gastro": F.col("room") == 65, "big": F.col("room") > 3})
    out = {r.visit_id: r.label for r in flags.select(
        "visit_id", first_label([("gastro", "G"), ("big", "B")], "other").alias("label")).collect()}
    assert out == {1: "G", 2: "other", 3: "B"}


def test_distinct_text_sorted_by_code_point(spark):
    df = spark.createDataFrame([(1, "b"), (1, "B"), (1, "b"), (1, "á"), (2, None)], "k int, item string")
    out = {r.k: r.t for r in agg_distinct_text(df, "k", "item", "; ", "t").collect()}
    assert out == {1: "B; b; á"}
