"""Fitted feature steps against pandas, and after saving and loading."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from sievekit.operators.features import ColumnMapper, Discretize, Impute, OrdinalEncode, Scale
from sievekit.operators.tabular import numeric_columns
from sievekit.plans import preparation


@pytest.fixture(scope="module")
def table(spark):
    numbers = [5.0, None, -3.0, float("nan"), 100.0, 7.5, float("inf"), 5.0]
    texts = ["b", None, "Ünï", "a", "b", "", "😀", "B"]
    rows = [(k, x, None if x is None else f" {x} ", t, 4.0, None) for k, (x, t) in enumerate(zip(numbers, texts))]
    return spark.createDataFrame(rows, "k long, x double, as_text string, t string, same double, none double")


def values(df, name):
    return [r[name] for r in sorted(df.collect(), key=lambda r: r.k)]


def test_numbers_and_numbers_as_text(table):
    x = pd.Series([5, np.nan, -3, np.nan, 100, 7.5, np.nan, 5.0])
    want = {
        Impute(["x", "as_text"]): x.fillna(x.mean()),
        Impute(["x", "as_text"], "median"): x.fillna(x.median()),
        Impute(["x", "as_text"], "constant", -1): x.fillna(-1),
        Scale(["x", "as_text"]): (x - x.mean()) / x.std(ddof=0),
        Scale(["x", "as_text"], "minmax"): (x - x.min()) / (x.max() - x.min()),
        Scale(["x", "as_text"], "maxabs"): x / 100,
        Scale(["x", "as_text"], "robust"): (x - x.median()) / (x.quantile(0.75) - x.quantile(0.25)),
        Scale(["x", "as_text"], "log"): (np.log(x + 4) - np.log(x + 4).mean()) / np.log(x + 4).std(ddof=0),
        Discretize(["x", "as_text"], 2, "width"): (x >= 48.5).astype(float).where(x.notna()),
    }
    for step, expected in want.items():
        got = step.fit(table).transform(table)
        for name in ("x", "as_text"):
            assert pd.Series(values(got, name), dtype=float).to_numpy() == pytest.approx(expected.to_numpy(), nan_ok=True)


def test_constant_and_empty_columns(table):
    got = Scale(["same", "none"]).fit(table).transform(table)
    assert values(got, "same") == [0.0] * 8 and values(got, "none") == [None] * 8


def test_codes_follow_code_points_and_can_be_inverted(spark, table, tmp_path):
    model = ColumnMapper([(["t"], [OrdinalEncode(null_as="")])]).fit(table)
    model.save(str(tmp_path / "codes"))
    model = PipelineModel.load(str(tmp_path / "codes"))
    coded = model.transform(table)
    assert coded.columns == table.columns
    assert values(coded, "t") == [3, 0, 4, 2, 3, 0, 5, 1]
    assert values(model.stages[0].inverse(coded), "t") == ["b", "", "Ünï", "a", "b", "", "😀", "B"]
    unseen = spark.createDataFrame([(0, "c"), (1, "b "), (2, None)], "k long, t string")
    assert values(model.transform(unseen), "t") == [6, 6, 0]
    assert values(OrdinalEncode(["t"]).fit(table).transform(unseen), "t") == [6, 6, None]


def test_groups_may_be_picked_from_the_table(table):
    model = ColumnMapper([(lambda df: numeric_columns(df, ["k"]), [Impute(strategy="constant", value=0), Scale()]), ([], [OrdinalEncode()])]).fit(table)
    got = model.transform(table)
    assert None not in values(got, "x") and values(got, "t") == values(table, "t")


def test_later_contacts_are_prepared_by_earlier_ones(spark, sf001, tmp_path):
    rows = pd.read_parquet(f"{sf001}/contacts.parquet")
    early = rows.called_at < pd.Timestamp("2025-08-01", tz="UTC")
    got = preparation.prepare_features(spark, sf001, str(tmp_path / "out")).toPandas().set_index("contact_id").sort_index()
    later = rows[~early].set_index("contact_id").sort_index()
    assert got.index.tolist() == later.index.tolist()
    assert got.columns.tolist() == [c for c in rows.columns if c not in ("contact_id", "called_at", "y")]
    for name in got.columns:
        if name == "balance" or pd.api.types.is_numeric_dtype(rows[name]) and name != "notes":
            fitted, applied = (pd.to_numeric(c.str.strip() if name == "balance" else c, errors="coerce").astype(float).replace([np.inf, -np.inf], np.nan) for c in (rows[early][name], later[name]))
            mean = fitted.mean()
            want = (applied.fillna(mean) - mean) / (fitted.fillna(mean).std(ddof=0) or 1.0)
            assert got[name].to_numpy() == pytest.approx(want.to_numpy(), rel=1e-7, abs=1e-9), name
        else:
            known = {v: k for k, v in enumerate(sorted(set(rows[early][name].fillna(""))))}
            assert got[name].tolist() == [known.get(v, len(known)) for v in later[name].fillna("")], name
