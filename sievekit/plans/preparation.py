"""Feature preparation jobs: fit on some rows, save, and apply to others."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievekit.operators.features import ColumnMapper, Deskew, Impute, OrdinalEncode, Scale
from sievekit.operators.tabular import numeric_columns, string_columns
from sievekit.session import scratch_path
from sievekit.sources.tables import load

NOT_FEATURES = ("contact_id", "called_at", "y")
#: Text columns that hold numbers.
NUMBER_TEXTS = ("balance",)


def prepare_features(spark: SparkSession, root: str, out_dir: str | None = None, fit_before: str = "2025-08-01 00:00:00") -> DataFrame:
    """Impute, encode and scale the features of later contacts by what earlier ones showed.

    Numbers are filled with their mean and standardised, texts become codes, null being the empty text.  The
    fitted preparation is saved as ``<out_dir>/preparation`` and loaded again before it is applied, as a
    later job would; the prepared rows go to ``<out_dir>/features``.
    """
    out_dir = out_dir or scratch_path(spark, "features")
    contacts = load(spark, root, "contacts")
    earlier = F.col("called_at") < F.lit(fit_before).cast("timestamp")
    numbers = [*numeric_columns(contacts, NOT_FEATURES), *NUMBER_TEXTS]
    texts = string_columns(contacts, (*NOT_FEATURES, *NUMBER_TEXTS))
    mapper = ColumnMapper([(numbers, [Impute(), Scale()]), (texts, [OrdinalEncode(null_as="")])])
    mapper.fit(contacts.where(earlier)).save(f"{out_dir}/preparation")

    later = contacts.where(~F.coalesce(earlier, F.lit(False)))
    prepared = PipelineModel.load(f"{out_dir}/preparation").transform(later)
    prepared.select("contact_id", *(c for c in contacts.columns if c in numbers or c in texts)).write.parquet(f"{out_dir}/features")
    return spark.read.parquet(f"{out_dir}/features")


def deskew_columns(spark: SparkSession, root: str) -> DataFrame:
    """Price bars with the logarithm taken of every column that is skewed or heavy-tailed over the whole table."""
    bars = load(spark, root, "bars").distinct()
    return Deskew(numeric_columns(bars)).fit(bars).transform(bars)


DESKEW_COLUMNS_SQL = """
WITH day AS (SELECT DISTINCT * FROM bars),
long AS (SELECT * FROM day UNPIVOT INCLUDE NULLS (x FOR name IN (open, high, low, close, volume, turn, pct_chg))),
clean AS (SELECT code, trade_date, name, CASE WHEN isfinite(x) THEN x END AS x FROM long),
centred AS (SELECT name, x - avg(x) OVER (PARTITION BY name) AS d FROM clean WHERE x IS NOT NULL),
shape AS (SELECT name, avg(d * d) AS m2, avg(d * d * d) AS m3, avg(d * d * d * d) AS m4 FROM centred GROUP BY name),
skewed AS (SELECT name FROM shape WHERE m2 > 0 AND (abs(m3 / pow(m2, 1.5)) > 0.5 OR abs(m4 / (m2 * m2) - 3) > 0.5)),
done AS (SELECT code, trade_date, c.name, CASE WHEN s.name IS NULL THEN x WHEN x > 0 THEN ln(x) END AS x FROM clean c LEFT JOIN skewed s USING (name))
SELECT code, trade_date, max(x) FILTER (name = 'open') AS open, max(x) FILTER (name = 'high') AS high, max(x) FILTER (name = 'low') AS low,
       max(x) FILTER (name = 'close') AS close, max(x) FILTER (name = 'volume') AS volume, max(x) FILTER (name = 'turn') AS turn,
       max(x) FILTER (name = 'pct_chg') AS pct_chg
FROM done GROUP BY code, trade_date
"""
