"""COCO documents written, read back line by line and as a whole, and imported."""

from __future__ import annotations

import json

import pytest
from sievekit.sources.coco import Coco, read_coco, write_coco


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: names that look like JSON, boxes outside the image, null and short boxes, an empty list."""
    images = [("a/one", 2, 'x}, {"\n[', 10, 8), ("a/one", 10, " b .jpg", 5, 5), ("two", 2, "c", 7, 7)]
    annotations = [
        ("a/one", 3, 2, 1, [1.9, -1.9, 100.0, 3.0]),
        ("a/one", 4, 2, 9, [0.0, 0.0, 1.0, 1.0]),
        ("a/one", 5, 2, 2, [0.0, None, 1.0, 1.0]),
        ("a/one", 6, 2, 2, None),
        ("a/one", 7, 77, 2, [0.1, 0.2, 0.3, 0.4]),
    ]
    path = str(tmp_path_factory.mktemp("coco") / "documents")
    made = Coco(
        spark.createDataFrame(images, "document string, id long, file_name string, width int, height int"),
        spark.createDataFrame(annotations, "document string, id long, image_id long, category_id int, bbox array<double>"),
        spark.createDataFrame([(1, "dog"), (2, "ca]t")], "id int, name string"),
    )
    assert write_coco(made, path).count() == 2
    return path


def test_documents_are_ordinary_json(folder):
    one, two = (json.load(open(f"{folder}/{name}.json")) for name in ("a/one", "two"))
    assert [i["id"] for i in one["images"]] == [2, 10] and one["images"][0]["file_name"] == 'x}, {"\n['
    assert [a["id"] for a in one["annotations"]] == [3, 4, 5, 6, 7]
    assert two["annotations"] == [] and one["categories"] == two["categories"] == [{"id": 1, "name": "dog"}, {"id": 2, "name": "ca]t"}]


def test_both_ways_of_reading_agree(spark, folder):
    (by_line, unreadable), (whole, _) = (read_coco(spark, folder, by_line=b) for b in (True, False))
    assert unreadable.count() == 0
    for one, other in zip(by_line, whole):
        assert one.schema == other.schema
        assert sorted(map(str, one.collect())) == sorted(map(str, other.collect())) != []


def test_broken_lines_are_reported(spark, tmp_path):
    (tmp_path / "d.json").write_text('{"images": [\n{"id": 1, "file_name": "a", "width": 3, "height": 3},\n{"id": 2, "file_na\n], "annotations": [\n], "categories": [\n]}\n')
    coco, unreadable = read_coco(spark, str(tmp_path), by_line=True)
    assert [r.id for r in coco.images.collect()] == [1]
    assert [tuple(r) for r in unreadable.collect()] == [("d", '{"id": 2, "file_na')]
