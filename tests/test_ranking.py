"""The distributed ordered scan against a single-machine computation."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sievekit.operators.ranking import positions, top_k, top_k_per_group


def _frame(spark, n=3000, seed=3):
    rng = np.random.default_rng(seed)
    # one hot group holds half the rows; ties in v are common
    g = np.where(rng.random(n) < 0.5, 0, rng.integers(1, 20, n))
    v = rng.integers(0, 50, n).astype(float)
    x = rng.integers(0, 2, n)
    return spark.createDataFrame(pd.DataFrame({"id": np.arange(n), "g": g, "v": v, "x": x})).repartition(7)


@pytest.mark.parametrize("local_limit", [0, 10**9], ids=["distributed", "windowed"])
def test_positions_grouped_with_sums_and_suffix_max(spark, local_limit):
    df = _frame(spark)
    out = positions(
        df,
        [F.col("v").desc(), F.col("id").asc()],
        ["g"],
        "pos",
        running={"cum_x": F.col("x")},
        derive={"ratio": F.col("cum_x") / F.col("pos")},
        suffix_max={"env": F.col("cum_x") / F.col("pos")},
        local_limit=local_limit,
    ).toPandas()
    ref = df.toPandas().sort_values(["g", "v", "id"], ascending=[True, False, True])
    ref["pos"] = ref.groupby("g").cumcount() + 1
    ref["cum_x"] = ref.groupby("g")["x"].cumsum()
    ref["ratio"] = ref["cum_x"] / ref["pos"]
    ref["env"] = ref.iloc[::-1].groupby("g")["ratio"].cummax().iloc[::-1]
    merged = ref.merge(out, on="id", suffixes=("", "_s"))
    assert len(merged) == len(ref)
    for c in ("pos", "cum_x"):
        assert (merged[c] == merged[c + "_s"]).all()
    for c in ("ratio", "env"):
        assert np.allclose(merged[c], merged[c + "_s"])


@pytest.mark.parametrize("local_limit", [0, 10**9], ids=["distributed", "windowed"])
def test_positions_global(spark, local_limit):
    df = _frame(spark, 500)
    out = positions(df, [F.col("v"), F.col("id")], name="p", local_limit=local_limit).toPandas().sort_values("p")
    ref = df.toPandas().sort_values(["v", "id"])
    assert list(out["id"]) == list(ref["id"])
    assert list(out["p"]) == list(range(1, len(ref) + 1))


def test_top_k_and_per_group(spark):
    df = _frame(spark, 800)
    got = top_k(df, 25, [F.col("v").desc(), F.col("id")]).toPandas()
    ref = df.toPandas().sort_values(["v", "id"], ascending=[False, True]).head(25)
    assert list(got.sort_values("rank")["id"]) == list(ref["id"])
    per = top_k_per_group(df, 3, ["g"], [F.col("v").desc(), F.col("id")]).toPandas()
    refg = df.toPandas().sort_values(["g", "v", "id"], ascending=[True, False, True]).groupby("g").head(3)
    assert sorted(per["id"]) == sorted(refg["id"])
