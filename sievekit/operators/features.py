"""Feature preparation that is fitted once, saved, and applied to later rows.

Every step is a Spark ML estimator over a list of ``columns`` and replaces them in
place; what it learned is in the model that ``fit`` returns.  :class:`ColumnMapper` sends
groups of columns through steps of their own and returns one ``PipelineModel``, which is
saved and loaded with Spark ML's own ``save`` and ``load``.

Numbers may also come as text: it is trimmed, and what is not a finite number
counts as null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievekit.operators.ranking import positions
from sievekit.operators.stats import BROADCAST_ROW_LIMIT, exact_quantiles
from sievekit.operators.tabular import finite_or_null, parse_number, string_columns
from sievekit.session import cut_lineage


class HasColumns(Params):
    """The columns that a step reads and replaces."""

    columns = Param(Params._dummy(), "columns", "columns to replace", TypeConverters.toListString)

    def __init__(self, columns: Sequence[str] = ()):
        super().__init__()
        self._set(columns=list(columns))

    def names(self) -> list[str]:
        return self.getOrDefault(self.columns)


def _numbers(df: DataFrame, names: Sequence[str]) -> dict[str, Column]:
    """The columns as finite doubles or null."""
    texts = set(string_columns(df))
    return {c: finite_or_null((parse_number(F.col(c)) if c in texts else F.col(c)).cast("double")) for c in names}


def _statistics(df: DataFrame, found: dict[str, Column]) -> dict:
    """Named aggregates in one pass."""
    return df.agg(*(value.alias(name) for name, value in found.items())).first().asDict() if found else {}


class NumberModel(Model, HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    """Number columns changed by what was fitted for each, in this order.

    ``fill`` replaces null; ``log_from`` gives ln(x - log_from + 1), at least 0; ``log`` gives ln(x), null
    unless x is positive; then ``minus`` is taken off and the rest divided by ``over``; ``edges``
    counts the inner bounds that the value reaches (``bins`` is the number of bins between all bounds).
    """

    fitted = Param(Params._dummy(), "fitted", "per column, what was fitted for it")

    def __init__(self, fitted: dict[str, dict] | None = None):
        super().__init__(list(fitted or {}))
        self._set(fitted=fitted or {})

    def _transform(self, df: DataFrame) -> DataFrame:
        changed = {}
        for name, x in _numbers(df, self.names()).items():
            known = self.getOrDefault(self.fitted)[name]
            if known.get("fill") is not None:
                x = F.coalesce(x, F.lit(float(known["fill"])))
            if known.get("log_from") is not None:
                x = F.ln(F.greatest(x - F.lit(float(known["log_from"])) + 1.0, F.when(x.isNotNull(), 1.0)))
            if known.get("log"):
                x = F.when(x > 0, F.ln(x))
            if known.get("minus") is not None:
                x = (x - F.lit(float(known["minus"]))) / F.lit(float(known["over"] or 1.0))
            if "edges" in known:
                x = F.when(x.isNotNull(), sum((F.when(x >= F.lit(float(e)), 1).otherwise(0) for e in known["edges"]), F.lit(0))).cast("int")
            changed[name] = x
        return df.withColumns(changed)


class TextFillModel(Model, HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    """Text columns with missing values replaced."""

    fitted = Param(Params._dummy(), "fitted", "per column, the text that replaces missing values")
    missing = Param(Params._dummy(), "missing", "texts that count as missing, besides null", TypeConverters.toListString)

    def __init__(self, fitted: dict[str, str] | None = None, missing: Sequence[str] = ()):
        super().__init__(list(fitted or {}))
        self._set(fitted=fitted or {}, missing=list(missing))

    def _transform(self, df: DataFrame) -> DataFrame:
        known, missing = self.getOrDefault(self.fitted), self.getOrDefault(self.missing)
        return df.withColumns({c: F.coalesce(_present(c, missing), F.lit(known[c])) for c in self.names()})


def _present(name: str, missing: Sequence[str]) -> Column:
    return F.when(~F.col(name).isin(list(missing)), F.col(name)) if missing else F.col(name)


class Impute(Estimator, HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    """Fill missing values: ``mean`` or ``median`` for numbers, ``mode`` (ties: the smallest) for text, or a ``constant``."""

    strategy = Param(Params._dummy(), "strategy", "mean, median, mode or constant", TypeConverters.toString)
    value = Param(Params._dummy(), "value", "the constant")
    missing = Param(Params._dummy(), "missing", "texts that count as missing, besides null", TypeConverters.toListString)

    def __init__(self, columns: Sequence[str] = (), strategy: str = "mean", value: object = None, missing: Sequence[str] = ()):
        super().__init__(columns)
        self._setDefault(value=None)
        self._set(strategy=strategy, value=value, missing=list(missing))

    def _fit(self, df: DataFrame) -> Model:
        strategy, value, missing = (self.getOrDefault(p) for p in (self.strategy, self.value, self.missing))
        if strategy == "mode" or (strategy == "constant" and isinstance(value, str)):
            fill = {c: value if strategy == "constant" else self._mode(df, c, missing) for c in self.names()}
            return TextFillModel(fill, missing)
        numbers = _numbers(df, self.names())
        if strategy == "constant":
            fill = dict.fromkeys(numbers, value)
        elif strategy == "median":
            fill = {c: exact_quantiles(df.select(x.alias("x")), "x", [0.5])[0] for c, x in numbers.items()}
        else:
            fill = _statistics(df, {c: F.avg(x) for c, x in numbers.items()})
        return NumberModel({c: {"fill": fill[c]} for c in numbers})

    @staticmethod
    def _mode(df: DataFrame, name: str, missing: Sequence[str]) -> str | None:
        counts = df.select(_present(name, missing).alias("value")).where("value IS NOT NULL").groupBy("value").count()
        top = counts.orderBy(F.desc("count"), "value").first()
        return top and top["value"]


class Scale(Estimator, HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    """Centre and scale numbers; where the divisor is 0, only centre.

    ``standard``: mean and population standard deviation.  ``minmax``: to 0 to 1.  ``maxabs``: by the largest
    absolute value.  ``robust``: median and distance between the quartiles.  ``log``: ln(x - minimum + 1), then ``standard``.
    """

    method = Param(Params._dummy(), "method", "standard, minmax, maxabs, robust or log", TypeConverters.toString)

    def __init__(self, columns: Sequence[str] = (), method: str = "standard"):
        super().__init__(columns)
        self._set(method=method)

    def _fit(self, df: DataFrame) -> NumberModel:
        method, numbers = self.getOrDefault(self.method), _numbers(df, self.names())
        if method == "log":
            lows = _statistics(df, {c: F.min(x) for c, x in numbers.items()})
            logs = NumberModel({c: {"log_from": lows[c]} for c in numbers})
            scaled = Scale(self.names()).fit(logs.transform(df)).getOrDefault("fitted")
            return NumberModel({c: {"log_from": lows[c]} | scaled[c] for c in numbers})
        if method == "robust":
            parts = {c: exact_quantiles(df.select(x.alias("x")), "x", [0.25, 0.5, 0.75]) for c, x in numbers.items()}
            return NumberModel({c: {} if q[1] is None else {"minus": q[1], "over": q[2] - q[0]} for c, q in parts.items()})
        centre, width = {
            "standard": (F.avg, F.stddev_pop),
            "minmax": (F.min, lambda x: F.max(x) - F.min(x)),
            "maxabs": (lambda x: F.max(x) * 0, lambda x: F.max(F.abs(x))),
        }[method]
        found = _statistics(df, {f"{k}{c}": f(x) for c, x in numbers.items() for k, f in (("-", centre), ("/", width))})
        return NumberModel({c: {"minus": found[f"-{c}"], "over": found[f"/{c}"]} for c in numbers})


class Deskew(Estimator, HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    """Take the logarithm of columns whose skewness or excess kurtosis is beyond ``limit``; leave the others alone."""

    limit = Param(Params._dummy(), "limit", "largest absolute skewness and excess kurtosis of a column that stays", TypeConverters.toFloat)

    def __init__(self, columns: Sequence[str] = (), limit: float = 0.5):
        super().__init__(columns)
        self._set(limit=limit)

    def _fit(self, df: DataFrame) -> NumberModel:
        numbers, limit = _numbers(df, self.names()), self.getOrDefault(self.limit)
        spread = _statistics(df, {c: F.max(x) > F.min(x) for c, x in numbers.items()})
        varied = {c: x for c, x in numbers.items() if spread[c]}
        shape = _statistics(df, {f"{k}{c}": f(x) for c, x in varied.items() for k, f in (("s", F.skewness), ("k", F.kurtosis))})
        return NumberModel({c: {"log": c in varied and max(abs(shape[f"s{c}"]), abs(shape[f"k{c}"])) > limit} for c in numbers})


class Discretize(Estimator, HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    """Numbers as bins from 0, with bounds at quantiles or (``width``) at equal distances.

    Without ``bins`` their number follows the fourth root of a column's distinct values.
    """

    bins = Param(Params._dummy(), "bins", "number of bins, or null")
    strategy = Param(Params._dummy(), "strategy", "quantile or width", TypeConverters.toString)

    def __init__(self, columns: Sequence[str] = (), bins: int | None = None, strategy: str = "quantile"):
        super().__init__(columns)
        self._setDefault(bins=None)
        self._set(bins=bins, strategy=strategy)

    def _fit(self, df: DataFrame) -> NumberModel:
        fitted = {}
        for name, x in _numbers(df, self.names()).items():
            values = df.select(x.alias("x")).where("x IS NOT NULL")
            bins = self.getOrDefault(self.bins) or round(values.distinct().count() ** 0.25) + 1
            shares = [k / bins for k in range(bins + 1)]
            if self.getOrDefault(self.strategy) == "quantile":
                bounds = exact_quantiles(values, "x", shares)
            else:
                low, high = values.agg(F.min("x"), F.max("x")).first()
                bounds = [None if low is None else low + (high - low) * s for s in shares]
            edges = sorted({b for b in bounds if b is not None})
            fitted[name] = {"edges": edges[1:-1], "bins": max(len(edges) - 1, 0)}
        return NumberModel(fitted)


class _CodeWriter(MLWriter):
    def __init__(self, model: OrdinalModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.codes.write.parquet(f"{path}/codes")


class _CodeReader(MLReader):
    def load(self, path: str) -> OrdinalModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = OrdinalModel()
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        model.codes = self.sparkSession.read.parquet(f"{path}/codes")
        return model


class OrdinalModel(Model, HasColumns, MLReadable, MLWritable):
    """Text columns as the codes in the table ``codes`` (``column``, ``value``, ``code``); values that it lacks get the number of known ones."""

    sizes = Param(Params._dummy(), "sizes", "per column, the number of known values")
    null_as = Param(Params._dummy(), "null_as", "the text that null stands for, or null")

    def __init__(self, codes: DataFrame | None = None, sizes: dict[str, int] | None = None, null_as: str | None = None):
        super().__init__(list(sizes or {}))
        self._setDefault(null_as=None)
        self._set(sizes=sizes or {}, null_as=null_as)
        self.codes = codes

    def write(self) -> MLWriter:
        return _CodeWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _CodeReader()

    def _known(self, name: str) -> DataFrame:
        known = self.codes.where(F.col("column") == name).select(F.col("value").alias("_value"), F.col("code").alias("_code"))
        return F.broadcast(known) if self.getOrDefault(self.sizes)[name] <= BROADCAST_ROW_LIMIT else known

    def _transform(self, df: DataFrame) -> DataFrame:
        null_as, order = self.getOrDefault(self.null_as), df.columns
        for name in self.names():
            value = F.col(name) if null_as is None else F.coalesce(F.col(name), F.lit(null_as))
            code = F.coalesce("_code", F.when(value.isNotNull(), F.lit(self.getOrDefault(self.sizes)[name])))
            df = df.join(self._known(name), value == F.col("_value"), "left").withColumn(name, code.cast("int")).drop("_value", "_code")
        return df.select(*order)

    def inverse(self, df: DataFrame) -> DataFrame:
        """The values that codes stand for; null for the code of unknown values."""
        order = df.columns
        for name in self.names():
            df = df.join(self._known(name), F.col(name) == F.col("_code"), "left").withColumn(name, F.col("_value")).drop("_value", "_code")
        return df.select(*order)


class OrdinalEncode(Estimator, HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    """Text as its place, from 0, among the column's distinct values in code-point order.

    Null stays null, unless ``null_as`` names a text that it stands for.
    """

    null_as = Param(Params._dummy(), "null_as", "the text that null stands for, or null")

    def __init__(self, columns: Sequence[str] = (), null_as: str | None = None):
        super().__init__(columns)
        self._setDefault(null_as=None)
        self._set(null_as=null_as)

    def _fit(self, df: DataFrame) -> OrdinalModel:
        null_as = self.getOrDefault(self.null_as)
        texts = df.select(*(F.col(c).cast("string").alias(c) for c in self.names()))
        values = texts.unpivot([], self.names(), "column", "value") if self.names() else df.selectExpr("'' AS column", "'' AS value").limit(0)
        values = values.fillna({"value": null_as}) if null_as is not None else values.where("value IS NOT NULL")
        numbered = positions(values.distinct(), [F.col("value")], ["column"], name="place")
        codes = cut_lineage(numbered.select("column", "value", (F.col("place") - 1).cast("int").alias("code")))
        sizes = {r["column"]: r["count"] for r in codes.groupBy("column").count().collect()}
        return OrdinalModel(codes, {c: sizes.get(c, 0) for c in self.names()}, null_as)


class ColumnMapper(Estimator):
    """Groups of columns, each sent through steps of its own; other columns stay as they are.

    A group is a list of names, or a function that picks them from the fitted table, with
    its steps; their ``columns`` are set here.  ``fit`` returns a ``PipelineModel``.
    """

    def __init__(self, groups: Sequence[tuple[Sequence[str] | Callable[[DataFrame], Sequence[str]], Sequence[Estimator | Transformer]]]):
        super().__init__()
        self.groups = groups

    def _fit(self, df: DataFrame) -> PipelineModel:
        fitted = []
        for choice, steps in self.groups:
            names = list(choice(df) if callable(choice) else choice)
            rows = df.select(*names)
            for step in steps:
                step = step.copy({step.columns: names})
                model = step.fit(rows) if isinstance(step, Estimator) else step
                fitted.append(model)
                rows = model.transform(rows)
        return PipelineModel(fitted)
