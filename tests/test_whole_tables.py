"""Jobs that must lose no row, resume after a stop, or notice the smallest change."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from sievekit.plans import annotations, detection, tabular, training
from sievekit.session import scratch_path
from sievekit.sources.io import read_box_index


def test_ingest_names_missing_splits_and_resumes(spark, sf0001, monkeypatch):
    folder = scratch_path(spark, "ingest-test")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(annotations, "validate_annotations", stop)
        with pytest.raises(RuntimeError):
            annotations.ingest_annotations(spark, sf0001, folder)
    again = annotations.ingest_annotations(spark, sf0001, folder)
    assert again.where("split is null").count() == 0
    assert again.where("split = 'unassigned'").count() > 0
    assert again.exceptAll(annotations.ingest_annotations(spark, sf0001)).count() == 0


def test_fingerprint_sees_a_microsecond(spark):
    digests = {tabular.fingerprint(spark.sql(f"select timestamp '2025-01-01 00:00:00.{us}' t")).first().digest for us in ("000001", "000002")}
    assert len(digests) == 2


def test_proposals_of_all_models(spark, sf0001):
    got = training.label_proposals(spark, sf0001)
    models = spark.read.parquet(f"{sf0001}/detections.parquet").select("model_id").distinct().count()
    assert got.select("model_id").distinct().count() == models
    assert got.groupBy("model_id", "image_id").count().where("count > 256").count() == 0


def test_detections_are_capped_by_class(spark):
    rows = spark.range(300).select(F.col("id").alias("det_id"), F.lit("m").alias("model_id"), F.lit(1).alias("image_id"), (F.col("id") % 3).alias("category_id"), F.lit(0.5).alias("score"))
    assert detection.top_k_by_image_and_class(rows, 100).count() == 300


def test_long_box_index_lines(spark, tmp_path):
    (tmp_path / "boxes.txt").write_text("a.jpg " + " ".join(f"{k},0,1,1,2" for k in range(500)) + "\n")
    assert read_box_index(spark, str(tmp_path)).count() == 500
