"""Round trips of the table, manifest and box-index formats, schema conforming and box conversions."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import types as T

from sievekit.functions.boxes import convert_boxes, expand_boxes, warp_boxes
from sievekit.sources import io


def _fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="sievekit-io-"), name)


def test_read_table_by_extension(spark, sf0001):
    orders = io.read_table(spark, f"{sf0001}/orders.parquet")
    assert orders.count() == spark.read.parquet(f"{sf0001}/orders.parquet").count()
    target = _fresh("orders.csv")
    io.write_table(orders.limit(20), target, fmt="csv")
    assert io.read_table(spark, target).count() == 20
    with pytest.raises(ValueError):
        io.read_table(spark, f"{sf0001}/orders.unknown")


def test_manifest_round_trip(spark):
    # made-up manifest rows for the test, including an empty label list and a single-quoted label
    rows = [(1, "a.jpg", ["car", "person"]), (2, "b.jpg", []), (3, "c 'q'.jpg", ["bus"])]
    df = spark.createDataFrame(rows, "id long, path string, classes array<string>")
    target = _fresh("manifest")
    io.write_manifest(df, target)
    back = {r["id"]: (r["path"], r["classes"], r["single_label"]) for r in io.read_manifest(spark, target, single="first").collect()}
    assert back == {1: ("a.jpg", ["car", "person"], "car"), 2: ("b.jpg", [], None), 3: ("c 'q'.jpg", ["bus"], "bus")}


def test_box_index_round_trip(spark):
    rows = [("img/1.jpg", 1, 10.0, 20.0, 30.0, 40.0, 2), ("img/1.jpg", 2, 1.0, 2.0, 3.0, 4.0, 0), ("img/2.jpg", 1, 5.0, 6.0, 7.0, 8.0, 1)]
    df = spark.createDataFrame(rows, "path string, box_id long, x1 double, y1 double, x2 double, y2 double, cls int")
    target = _fresh("index")
    io.write_box_index(df, target)
    back = sorted(tuple(r) for r in io.read_box_index(spark, target).collect())
    assert back == [("img/1.jpg", 1, 10.0, 20.0, 30.0, 40.0, 2), ("img/1.jpg", 2, 1.0, 2.0, 3.0, 4.0, 0), ("img/2.jpg", 1, 5.0, 6.0, 7.0, 8.0, 1)]


def test_conform(spark):
    df = spark.createDataFrame([(1, 2.5, "x")], "a int, b double, c string")
    want = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.FloatType())])
    out = io.conform(df, want)
    assert [f.dataType for f in out.schema.fields][:2] == [T.LongType(), T.FloatType()] and out.columns == ["a", "b", "c"]
    assert io.conform(df, want, drop_extra=True).columns == ["a", "b"]
    with pytest.raises(ValueError):
        io.conform(df, T.StructType([T.StructField("z", T.IntegerType())]))


def test_box_conversions_round_trip(spark):
    df = spark.createDataFrame([(10.0, 20.0, 50.0, 80.0, 100, 200)], "b0 double, b1 double, b2 double, b3 double, width int, height int")
    for form in ("xywh", "cxcywh", "ncxcywh"):
        back = convert_boxes(convert_boxes(df, "xyxy", form), form, "xyxy").first()
        assert [round(back[f"b{i}"], 9) for i in range(4)] == [10.0, 20.0, 50.0, 80.0]
    grown = expand_boxes(spark.createDataFrame([(0.0, 0.0, 10.0, 20.0)], "x1 double, y1 double, x2 double, y2 double"), 1.0, 0.0, square=True).first()
    assert (grown["x1"], grown["y1"], grown["x2"], grown["y2"]) == (-5.0, 0.0, 15.0, 20.0)
    flip = warp_boxes(spark.createDataFrame([(1.0, 2.0, 3.0, 4.0)], "x1 double, y1 double, x2 double, y2 double"), [[-1, 0, 10], [0, 1, 0]]).first()
    assert (flip["x1"], flip["y1"], flip["x2"], flip["y2"]) == (7.0, 2.0, 9.0, 4.0)


def test_regression_report(spark):
    import numpy as np

    from sievekit.operators.misc import regression_report

    y = np.array([1.0, 2.0, 3.0, 4.0])
    p = np.array([1.5, 1.5, 3.5, 3.0])
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(y, p)], "y double, p double")
    r = regression_report(df, "y", "p").first()
    mse = float(np.mean((p - y) ** 2))
    assert abs(r["mse"] - mse) < 1e-12 and abs(r["rmse"] - mse**0.5) < 1e-12
    assert abs(r["mae"] - float(np.mean(np.abs(p - y)))) < 1e-12
    assert abs(r["msle"] - float(np.mean((np.log1p(p) - np.log1p(y)) ** 2))) < 1e-12
    assert abs(r["r2"] - (1 - mse / float(np.var(y)))) < 1e-12


def test_scan_media(spark):
    from sievekit.operators.misc import scan_media

    root = tempfile.mkdtemp(prefix="sievekit-media-")
    for sub, name, data in (("cat", "a.jpg", b"x"), ("dog", "b.png", b"yy"), ("dog", "empty.jpg", b""), ("dog", "note.txt", b"z")):
        os.makedirs(os.path.join(root, sub), exist_ok=True)
        with open(os.path.join(root, sub, name), "wb") as fh:
            fh.write(data)
    got = sorted((r["path"].rsplit("/", 1)[1], r["label"]) for r in scan_media(spark, root, ("jpg", "png"), True).collect())
    assert got == [("a.jpg", "cat"), ("b.png", "dog")]


def test_column_function_concat_and_selectors(spark):
    from sievekit.operators.misc import ColumnFunction, concat_datasets, select_columns

    df = spark.createDataFrame([(1, "a", 2.0), (2, "b", 2.0)], "id long, s string, v double")
    stage = ColumnFunction(lambda c: c * 10, "id", "id10")
    assert [r["id10"] for r in stage.transform(df).collect()] == [10, 20]
    both = concat_datasets(df, df.select("id"))
    assert both.count() == 4 and both.filter("s IS NULL").count() == 2
    assert select_columns(df, "numeric") == ["id", "v"]
    assert select_columns(df, "numeric", max_distinct=1) == ["v"]
    assert select_columns(df, pattern="^s$") == ["s"]


def test_voc07_ap_eleven_points(spark):
    from sievekit.plans.detection import voc07_ap

    rec = [0.1, 0.2, 0.2, 0.5, 0.55]
    prec = [1.0, 1.0, 0.66, 0.8, 0.6]
    df = spark.createDataFrame([("m", r, p) for r, p in zip(rec, prec)], "k string, recall double, precision double")
    ref = sum(max([p for r, p in zip(rec, prec) if r >= t] or [0.0]) for t in [i / 10 for i in range(11)]) / 11
    assert abs(voc07_ap(df, ["k"]).first()["ap11"] - ref) < 1e-12


def test_profile_regression_target(spark):
    from sievekit.plans.tabular import profile_regression_target

    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10]] + [(None,)], "y double")
    got = {r["bin"]: r["count"] for r in profile_regression_target(df, "y").collect()}
    assert sum(got.values()) == 11 and got[0] == 2 and got[9] == 1
    assert profile_regression_target(df, "y").first()["n_missing"] == 1


def test_read_polygon_csv(spark):
    path = _fresh("regions.csv")
    # made-up region rows for the test; the second image is not registered
    with open(path, "w") as fh:
        fh.write('filename,region_shape_attributes\n')
        fh.write('a.jpg,"{""name"":""polygon"",""all_points_x"":[1,5,3],""all_points_y"":[2,8,4]}"\n')
        fh.write('b.jpg,"{""name"":""polygon"",""all_points_x"":[0,1],""all_points_y"":[0,1]}"\n')
    images = spark.createDataFrame([("a.jpg",)], "file_name string")
    got = [tuple(r) for r in io.read_polygon_csv(spark, path, images).collect()]
    assert got == [("a.jpg", 1.0, 2.0, 5.0, 8.0)]
