"""Tabular dataset jobs on the contacts training table.

Cleaning decisions, profiles and fitted encoders.  Fitting is always a
distributed aggregate; the fitted state (a handful of numbers or a small
dictionary table) is then applied as a projection or a join.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sievekit.functions.hashing import hash_key
from sievekit.operators import tabular as TB
from sievekit.operators.features import ColumnMapper, Discretize, Impute, OrdinalEncode, Scale
from sievekit.operators.ranking import positions
from sievekit.operators.stats import erfinv, sized_broadcast
from sievekit.session import scratch_path, ship_package
from sievekit.sources.tables import load

SPLIT_AT = "2025-07-01 00:00:00"


def _contacts(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return load(spark, root, "contacts", list(cols) if cols else None)


def _scalar(df: DataFrame, expr) -> object:
    return df.agg(expr).first()[0]


# ---------------------------------------------------------------- fitted transforms


def impute_columns(spark: SparkSession, root: str) -> DataFrame:
    """Mean imputation for age, most-frequent imputation for education."""
    df = _contacts(spark, root, "contact_id", "age", "education")
    steps = [(["age"], [Impute()]), (["education"], [Impute(strategy="mode", missing=[TB.MISSING_TOKEN])])]
    filled = ColumnMapper(steps).fit(df).transform(df)
    return filled.select("contact_id", F.col("age").alias("age_filled"), F.col("education").alias("education_filled"))


def scale_columns(spark: SparkSession, root: str) -> DataFrame:
    """Standard, min-max and robust scaling with statistics fitted on the whole table."""
    df = _contacts(spark, root, "contact_id", "duration", "age", "campaign")
    scaled = ColumnMapper([(["duration"], [Scale()]), (["age"], [Scale(method="minmax")]), (["campaign"], [Scale(method="robust")])]).fit(df).transform(df)
    return scaled.select("contact_id", F.col("duration").alias("duration_std"), F.col("age").alias("age_minmax"), F.col("campaign").alias("campaign_robust"))


def log_scale(spark: SparkSession, root: str) -> DataFrame:
    """Shift duration to start at one, take the log and standardise."""
    df = _contacts(spark, root, "contact_id", "duration")
    return Scale(["duration"], "log").fit(df).transform(df).withColumnRenamed("duration", "duration_log")


def rank_scale(spark: SparkSession, root: str) -> DataFrame:
    """Gauss-rank transform of balance: ranks spread over (-0.999, 0.999), then erfinv."""
    df = _contacts(spark, root, "contact_id", "balance")
    num = TB.finite_or_null(TB.parse_number(F.col("balance")))
    parsed = df.select("contact_id", num.alias("b"))
    valid = parsed.filter(F.col("b").isNotNull())
    n = valid.count()
    ship_package(spark)
    ranked = positions(valid, [F.col("b"), F.col("contact_id")], name="_pos")
    if n <= 1:
        gauss = F.lit(0.0)
    else:
        gauss = erfinv((F.col("_pos") - 1) * F.lit(1.998 / (n - 1)) - F.lit(0.999))
    scored = ranked.select("contact_id", gauss.alias("balance_gauss"))
    return parsed.select("contact_id").join(scored, "contact_id", "left")


def _dictionary(values: DataFrame, col: str) -> DataFrame:
    """Distinct non-null values of ``col`` numbered 0.. in binary order (a table, not a literal)."""
    distinct = values.select(F.col(col).alias("value")).filter(F.col("value").isNotNull()).distinct()
    return positions(distinct, [F.col("value")], name="_pos").select("value", (F.col("_pos") - 1).cast("int").alias("code"))


def ordinal_encode(spark: SparkSession, root: str) -> DataFrame:
    """Integer codes of sorted categories fitted on earlier contacts; unseen values get n."""
    df = _contacts(spark, root, "contact_id", "job", "month", "called_at")
    coded = OrdinalEncode(["job", "month"]).fit(df.filter(F.col("called_at") < F.lit(SPLIT_AT).cast("timestamp"))).transform(df)
    return coded.select("contact_id", F.col("job").alias("job_code"), F.col("month").alias("month_code"))


ONE_HOT_CATEGORY_LIMIT = 10_000


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    """One indicator per category of marital, as long rows (contact, category)."""
    df = _contacts(spark, root, "contact_id", "marital")
    cats = [r["marital"] for r in df.select("marital").filter(F.col("marital").isNotNull()).distinct().collect()]
    if len(cats) > ONE_HOT_CATEGORY_LIMIT:
        raise ValueError("too many categories for indicator columns")
    cats = sorted(cats, key=lambda s: s.encode("utf-8"))
    entries = F.array(
        *[
            F.struct(F.lit(i).alias("cat_index"), F.lit(v).alias("value"), F.lit(f"marital_{i}_" + _safe_name(v)).alias("column_name"))
            for i, v in enumerate(cats)
        ]
    )
    exploded = df.select("contact_id", "marital", F.explode(entries).alias("e"))
    return exploded.select(
        "contact_id",
        F.col("e.cat_index").cast("int").alias("cat_index"),
        F.col("e.column_name").alias("column_name"),
        F.when(F.col("marital") == F.col("e.value"), 1).otherwise(0).cast("int").alias("indicator"),
    )


def _safe_name(v: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in v)


def discretize(spark: SparkSession, root: str) -> DataFrame:
    """Quantile bins of duration; the number of bins grows with the fourth root of its distinct count."""
    df = _contacts(spark, root, "contact_id", "duration")
    model = Discretize(["duration"]).fit(df)
    n_bins = model.getOrDefault(model.fitted)["duration"]["bins"]
    return model.transform(df).select("contact_id", F.col("duration").alias("bin"), F.lit(n_bins).cast("int").alias("n_bins"))


def multi_value_encode(spark: SparkSession, root: str) -> DataFrame:
    """Pipe-separated tags as zero-padded arrays of sorted-vocabulary codes (from 1)."""
    df = _contacts(spark, root, "contact_id", "tags")
    tokens = df.select(
        "contact_id", F.filter(F.split(F.coalesce("tags", F.lit("")), r"\|"), lambda t: t != "").alias("toks")
    )
    longest = _scalar(tokens, F.max(F.size("toks"))) or 0
    exploded = tokens.select("contact_id", F.posexplode("toks").alias("pos", "value"))
    vocab = _dictionary(exploded, "value").withColumn("code", F.col("code") + 1)
    vocab = sized_broadcast(vocab)
    coded = exploded.join(vocab, "value").groupBy("contact_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "code"))), lambda s: s["code"]).alias("c")
    )
    padded = F.concat(
        F.coalesce(F.col("c"), F.array().cast("array<int>")),
        F.array_repeat(F.lit(0), F.lit(longest) - F.coalesce(F.size("c"), F.lit(0))),
    )
    return df.select("contact_id").join(coded, "contact_id", "left").select("contact_id", padded.cast("array<int>").alias("codes"))


def datetime_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of called_at in UTC with a fixed set of columns."""
    df = _contacts(spark, root, "contact_id", "called_at")
    t = F.col("called_at")
    wd = F.weekday(t)
    return df.select(
        "contact_id",
        F.year(t).alias("year"),
        F.month(t).alias("month"),
        F.dayofmonth(t).alias("day"),
        F.hour(t).alias("hour"),
        F.minute(t).alias("minute"),
        F.second(t).cast("int").alias("second"),
        F.weekofyear(t).alias("week"),
        wd.cast("int").alias("weekday"),
        F.dayofyear(t).alias("day_of_year"),
        (wd >= 5).alias("weekend"),
        F.floor(F.unix_micros(t) / F.lit(1_000_000)).cast("long").alias("epoch"),
    )


GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"  # standard base-32 geohash symbols


def geohash(lat, lon, precision: int = 12):
    """Standard geohash by interval bisection, longitude first, as a Column expression."""
    nbits = 5 * precision
    init = F.struct(
        F.lit(-90.0).alias("la0"), F.lit(90.0).alias("la1"), F.lit(-180.0).alias("lo0"), F.lit(180.0).alias("lo1"),
        F.lit(0).cast("long").alias("bits"),
    )

    def step(acc, i):
        even = (i % 2) == 0
        lo_mid = (acc["lo0"] + acc["lo1"]) / 2
        la_mid = (acc["la0"] + acc["la1"]) / 2
        lon_up = lon > lo_mid
        lat_up = lat > la_mid
        bit = F.when(even, lon_up.cast("long")).otherwise(lat_up.cast("long"))
        return F.struct(
            F.when(~even & lat_up, la_mid).otherwise(acc["la0"]).alias("la0"),
            F.when(~even & ~lat_up, la_mid).otherwise(acc["la1"]).alias("la1"),
            F.when(even & lon_up, lo_mid).otherwise(acc["lo0"]).alias("lo0"),
            F.when(even & ~lon_up, lo_mid).otherwise(acc["lo1"]).alias("lo1"),
            (acc["bits"] * 2 + bit).alias("bits"),
        )

    bits = F.aggregate(F.sequence(F.lit(0), F.lit(nbits - 1)), init, step)["bits"]
    chars = [
        F.substring(F.lit(GEOHASH_ALPHABET), (F.shiftright(bits, 5 * (precision - 1 - j)).bitwiseAND(31) + 1).cast("int"), 1)
        for j in range(precision)
    ]
    return F.concat(*chars)


def geo_features(spark: SparkSession, root: str) -> DataFrame:
    """Haversine distance to (0, 0) and 12-character geohash of valid coordinates."""
    df = _contacts(spark, root, "contact_id", "lat", "lon")
    lat, lon = F.col("lat"), F.col("lon")
    valid = lat.between(-90, 90) & lon.between(-180, 180)
    phi, lam = F.radians(lat), F.radians(lon)
    a = F.pow(F.sin(phi / 2), 2) + F.cos(phi) * F.pow(F.sin(lam / 2), 2)
    dist = F.lit(2 * 6371.0) * F.asin(F.sqrt(a))
    return df.select(
        "contact_id",
        F.when(valid, dist).alias("dist_km"),
        F.when(valid, geohash(lat, lon)).alias("geohash"),
    )


# ---------------------------------------------------------------- profiling and cleaning


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Row count, type and null ratio of every column, in one pass."""
    df = _contacts(spark, root)
    names = df.columns
    row = df.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(names)])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"), F.col("n").alias("n_rows"), F.col(f"m{i}").alias("n_missing")
            )
            for i, c in enumerate(names)
        ]
    )
    return row.select(F.inline(entries)).select(
        "column_name",
        "data_type",
        F.col("n_rows").cast("long"),
        F.col("n_missing").cast("long"),
        (F.col("n_missing") / F.col("n_rows")).alias("missing_ratio"),
    )


def profile_target(spark: SparkSession, root: str, label: str = "y") -> DataFrame:
    """Missing and distinct counts of the label and its ten commonest classes."""
    df = _contacts(spark, root, label)
    tot = df.agg(F.count_if(F.col(label).isNull()).alias("n_missing"), F.count_distinct(label).alias("n_distinct")).first()
    top = (
        df.filter(F.col(label).isNotNull())
        .groupBy(F.col(label).alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("value").asc())
        .limit(10)
    )
    return top.select(
        "value", "count", F.lit(tot["n_missing"]).cast("long").alias("n_missing"), F.lit(tot["n_distinct"]).cast("long").alias("n_distinct")
    )


def infer_task(spark: SparkSession, root: str, candidates=("y", "job", "duration", "campaign")) -> DataFrame:
    """The learning task implied by each candidate label column."""
    df = _contacts(spark, root, *candidates)
    row = df.agg(*[F.count_distinct(c).alias(f"d{i}") for i, c in enumerate(candidates)])
    types = {f.name: f.dataType for f in df.schema.fields}
    entries = []
    for i, c in enumerate(candidates):
        d = F.col(f"d{i}")
        dt = types[c]
        task = F.when(d == 2, "binary")
        if TB.is_float(dt):
            task = task.otherwise("regression")
        elif TB.is_integer(dt):
            task = task.when(d > 1000, "regression").otherwise("multiclass")
        else:
            task = task.when(d > 1000, "error").otherwise("multiclass")
        entries.append(F.struct(F.lit(c).alias("column_name"), d.cast("long").alias("n_distinct"), task.alias("task")))
    return row.select(F.inline(F.array(*entries)))


def drop_uninformative_columns(spark: SparkSession, root: str, label: str = "y", idness: float = 0.99) -> DataFrame:
    """Constant columns and identifier-like columns."""
    df = _contacts(spark, root)
    names = [c for c in df.columns if c != label]
    types = {f.name: f.dataType for f in df.schema.fields}
    row = df.agg(F.count(F.lit(1)).alias("R"), *[F.count_distinct(F.col(c)).alias(f"d{i}") for i, c in enumerate(names)])
    entries = []
    for i, c in enumerate(names):
        d = F.col(f"d{i}")
        reason = F.when(d <= 1, "constant")
        if TB.is_idlike_type(types[c]):
            reason = reason.when(d / F.col("R") > idness, "idlike")
        entries.append(F.struct(F.lit(c).alias("column_name"), d.cast("long").alias("n_distinct"), reason.alias("reason")))
    return row.select(F.inline(F.array(*entries)))


def drop_duplicate_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns equal to an earlier column on every row."""
    df = _contacts(spark, root)
    same = TB.duplicate_columns(df)
    rows = [(c, a) for c, a in same.items()]
    base = df.agg(F.count(F.lit(1)).alias("_n"))
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(a).alias("same_as")) for c, a in rows]) if rows else None
    if entries is None:
        return base.select(F.inline(F.array().cast("array<struct<column_name:string,same_as:string>>")))
    return base.select(F.inline(entries))


def correct_types(spark: SparkSession, root: str, cat_exponent: float = 0.5) -> DataFrame:
    """Categorical, numeric-text or free-text decision for each string column."""
    df = TB.null_sentinels(_contacts(spark, root))
    names = TB.string_columns(df)
    aggs = [F.count(F.lit(1)).alias("R")]
    for i, c in enumerate(names):
        aggs.append(F.count_distinct(c).alias(f"d{i}"))
        aggs.append(F.count_if(F.col(c).isNotNull() & TB.parse_number(F.col(c)).isNull()).alias(f"b{i}"))
    row = df.agg(*aggs)
    entries = []
    for i, c in enumerate(names):
        d, b = F.col(f"d{i}"), F.col(f"b{i}")
        kind = F.when(d <= F.pow(F.col("R"), cat_exponent), "categorical").when(b == 0, "numeric").otherwise("text")
        entries.append(F.struct(F.lit(c).alias("column_name"), d.cast("long").alias("n_distinct"), b.cast("long").alias("n_bad"), kind.alias("kind")))
    return row.select(F.inline(F.array(*entries)))


_INT_RANGES = [("tinyint", -128, 127), ("smallint", -32768, 32767), ("int", -(2**31), 2**31 - 1)]
_FLOAT_MAX = 3.4028235e38


def downcast_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Narrowest numeric type strictly containing each numeric column's range."""
    df = _contacts(spark, root)
    names = TB.numeric_columns(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    row = df.agg(*[x for i, c in enumerate(names) for x in (F.min(c).cast("double").alias(f"lo{i}"), F.max(c).cast("double").alias(f"hi{i}"))])
    entries = []
    for i, c in enumerate(names):
        lo, hi = F.col(f"lo{i}"), F.col(f"hi{i}")
        keep = types[c].simpleString()
        if TB.is_integer(types[c]):
            t = F.when(lo.isNull(), F.lit(keep))
            for name, a, b in _INT_RANGES:
                t = t.when((lo > a) & (hi < b), name)
            t = t.otherwise("bigint")
        else:
            t = F.when(lo.isNull(), F.lit(keep)).when((lo > -_FLOAT_MAX) & (hi < _FLOAT_MAX), "float").otherwise("double")
        entries.append(F.struct(F.lit(c).alias("column_name"), lo.alias("min_value"), hi.alias("max_value"), t.alias("new_type")))
    return row.select(F.inline(F.array(*entries)))


def normalize_missing(spark: SparkSession, root: str) -> DataFrame:
    """Sentinel text and infinities to null; rows without a label dropped."""
    df = TB.null_sentinels(_contacts(spark, root, "contact_id", "education", "balance", "y"))
    return df.filter(F.col("y").isNotNull()).select(
        "contact_id", "education", TB.finite_or_null(TB.parse_number(F.col("balance"))).alias("balance"), "y"
    )


def shape_stats(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Population skewness and excess kurtosis of numeric columns."""
    df = _contacts(spark, root)
    names = TB.numeric_columns(df, exclude=("contact_id",))
    aggs = []
    for i, c in enumerate(names):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}")]
    means = df.agg(*aggs).first()
    mom = []
    for i, c in enumerate(names):
        d = F.col(c).cast("double") - F.lit(means[f"m{i}"])
        mom += [F.avg(d * d).alias(f"a{i}"), F.avg(d * d * d).alias(f"b{i}"), F.avg(d * d * d * d).alias(f"c{i}")]
    row = df.agg(*mom)
    entries = []
    for i, c in enumerate(names):
        m2, m3, m4 = F.col(f"a{i}"), F.col(f"b{i}"), F.col(f"c{i}")
        ok = m2.isNotNull() & (m2 > 0)
        skew = F.when(ok, m3 / F.pow(m2, 1.5))
        kurt = F.when(ok, m4 / (m2 * m2) - 3)
        flag = F.coalesce((F.abs(skew) > threshold) | (F.abs(kurt) > threshold), F.lit(False))
        entries.append(F.struct(F.lit(c).alias("column_name"), skew.alias("skew"), kurt.alias("kurtosis"), flag.alias("flagged")))
    return row.select(F.inline(F.array(*entries)))


def fingerprint_table(spark: SparkSession, root: str) -> DataFrame:
    """Order-free digest of column names, types and row content (multiset of rows)."""
    df = _contacts(spark, root)
    return fingerprint(df)


#: Rows as text that keeps nulls and every microsecond.
_EXACT_JSON = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def fingerprint(df: DataFrame) -> DataFrame:
    """One row ``n_rows, digest``: sums of per-row 120-bit hashes, independent of row order."""
    row_text = F.to_json(F.struct(*[F.col(c) for c in df.columns]), _EXACT_JSON)
    h = F.md5(row_text)
    lane1 = F.conv(F.substring(h, 1, 15), 16, 10).cast("decimal(38,0)")
    lane2 = F.conv(F.substring(h, 16, 15), 16, 10).cast("decimal(38,0)")
    header = "|".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"), F.sum(lane1).alias("s1"), F.sum(lane2).alias("s2"))
    digest = F.sha2(F.concat_ws("#", F.lit(header), F.col("n_rows").cast("string"), F.coalesce(F.col("s1").cast("string"), F.lit("0")), F.coalesce(F.col("s2").cast("string"), F.lit("0"))), 256)
    return agg.select(F.col("n_rows").cast("long"), digest.alias("digest"))


def assign_folds(spark: SparkSession, root: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Stratified k-fold membership of labelled contacts in seeded hash order."""
    df = _contacts(spark, root, "contact_id", "y").filter(F.col("y").isNotNull())
    ranked = positions(df.withColumn("_h", hash_key(seed, "contact_id")), [F.col("_h"), F.col("contact_id")], ["y"], "_pos")
    return ranked.select("contact_id", "y", ((F.col("_pos") - 1) % k).cast("int").alias("fold"))


def prequential_split(spark: SparkSession, root: str, n_splits: int = 5) -> DataFrame:
    """Time-ordered fold bounds: growing window, and with a one-block gap."""
    df = _contacts(spark, root, "contact_id")
    n = F.col("n")
    block = F.floor(n / n_splits)
    rem = n - block * n_splits

    def start(k: int):
        return F.lit(0) if k == 0 else rem + block * k

    def end(k: int):
        return start(k) + (block + rem if k == 0 else block) - 1

    rows = []
    for k in range(1, n_splits):
        rows.append(F.struct(F.lit("growing").alias("strategy"), F.lit(k).alias("fold"), F.lit(0).cast("long").alias("train_start"), (start(k) - 1).cast("long").alias("train_end"), start(k).cast("long").alias("test_start"), end(k).cast("long").alias("test_end")))
    for k in range(2, n_splits):
        rows.append(F.struct(F.lit("gap").alias("strategy"), F.lit(k).alias("fold"), F.lit(0).cast("long").alias("train_start"), (start(k - 1) - 1).cast("long").alias("train_end"), start(k).cast("long").alias("test_start"), end(k).cast("long").alias("test_end")))
    return df.agg(F.count(F.lit(1)).alias("n")).select(F.inline(F.array(*rows)))


# ---------------------------------------------------------------- drift


def covariate_shift(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Per column, the AUC of telling later contacts from earlier ones by its value alone.

    Values are unpivoted to (column, value) rows and counted per side; each
    value's score is its share of test rows, and the AUC is a Mann-Whitney
    statistic over per-score counts with ties counting one half.
    """
    df = _contacts(spark, root)
    cols = [c for c in df.columns if c not in ("contact_id", "called_at", "y")]
    is_test = (F.col("called_at") >= F.lit(SPLIT_AT).cast("timestamp")).cast("int")
    pairs = F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v")) for c in cols])
    long = df.select(is_test.alias("t"), F.explode(pairs).alias("p")).select("t", "p.k", "p.v")
    per_value = long.groupBy("k", "v").agg(F.sum("t").alias("nt"), F.count(F.lit(1)).alias("na"))
    per_value = per_value.withColumn("score", F.col("nt") / F.col("na"))
    per_score = per_value.groupBy("k", "score").agg(F.sum("nt").alias("nt"), F.sum(F.col("na") - F.col("nt")).alias("nr"))
    w = Window.partitionBy("k").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    per_score = per_score.withColumn("train_below", F.coalesce(F.sum("nr").over(w), F.lit(0)))
    res = per_score.groupBy("k").agg(
        F.sum(F.col("nt") * (F.col("train_below") + F.col("nr") * 0.5)).alias("u"),
        F.sum("nt").alias("n_test"),
        F.sum("nr").alias("n_train"),
    )
    auc = F.col("u") / (F.col("n_test") * F.col("n_train"))
    return res.select(
        F.col("k").alias("column_name"),
        F.col("n_train").cast("long"),
        F.col("n_test").cast("long"),
        auc.alias("auc"),
        (auc > threshold).alias("flagged"),
    )


# ---------------------------------------------------------------- collinearity


def _ward_flat_clusters(x: np.ndarray, t: float = 1.0) -> list[int]:
    """Ward agglomeration of the rows of ``x`` cut at merge distance ``t``; returns a label per row."""
    n = x.shape[0]
    clusters = {i: [i] for i in range(n)}
    sizes = {i: 1 for i in range(n)}
    d = {}
    for i in range(n):
        for j in range(i + 1, n):
            d[(i, j)] = float(np.linalg.norm(x[i] - x[j]))
    next_id = n
    while len(clusters) > 1:
        (a, b), dist = min(d.items(), key=lambda kv: (kv[1], kv[0]))
        if dist > t:
            break
        na, nb = sizes[a], sizes[b]
        new = next_id
        next_id += 1
        clusters[new] = clusters.pop(a) + clusters.pop(b)
        sizes[new] = na + nb
        for c in list(clusters):
            if c == new:
                continue
            nc = sizes[c]
            dac = d[(min(a, c), max(a, c))]
            dbc = d[(min(b, c), max(b, c))]
            val = math.sqrt(max(((na + nc) * dac**2 + (nb + nc) * dbc**2 - nc * dist**2) / (na + nb + nc), 0.0))
            d[(c, new)] = val
        d = {k: v for k, v in d.items() if a not in k and b not in k}
    labels = [0] * n
    for cid, members in clusters.items():
        for m in members:
            labels[m] = cid
    return labels


def _rank_rows(long: DataFrame, ranks: DataFrame, p: int) -> DataFrame:
    """One row per ``contact_id`` with the rank ``r`` of its value in each of ``p`` columns, named 0 to p - 1.

    ``long`` has ``contact_id``, ``k`` and ``v``; ``ranks`` has ``r`` and the count ``cnt`` of each ``k`` and ``v``.
    Values that make up a thousandth of a column are few and are broadcast, so no task gets all rows of one.
    """
    often = Window.partitionBy("k")
    common = ranks.withColumn("_n", F.sum("cnt").over(often)).where("1000 * cnt > _n").select("k", "v", "r")
    found = long.join(F.broadcast(common), ["k", "v"], "left")
    rest = found.where("r is null").drop("r").join(ranks.select("k", "v", "r"), ["k", "v"])
    # moved before they are grouped: a task that holds a few ranks of each of many contacts could not combine them
    ranked = found.where("r is not null").unionByName(rest).select("contact_id", "k", "r").repartition("contact_id")
    return ranked.groupBy("contact_id").agg(*[F.first(F.when(F.col("k") == i, F.col("r")), ignorenulls=True).alias(str(i)) for i in range(p)])


def drop_collinear(spark: SparkSession, root: str) -> DataFrame:
    """Cluster numeric columns by Spearman correlation (Ward, cut at 1) and keep each cluster's first column.

    Average ranks come from distributed per-column counts and prefix sums;
    the Pearson matrix of ranks is one aggregate of pairwise sums.  Only the
    p x p matrix is clustered on the driver.
    """
    df = _contacts(spark, root)
    names = TB.numeric_columns(df, exclude=("contact_id",))
    cond = F.lit(True)
    for c in names:
        cond = cond & F.col(c).isNotNull()
    rows = df.filter(cond).select("contact_id", *[F.col(c).cast("double").alias(c) for c in names])
    pairs = F.array(*[F.struct(F.lit(i).alias("k"), F.col(c).alias("v")) for i, c in enumerate(names)])
    long = rows.select("contact_id", F.explode(pairs).alias("p")).select("contact_id", "p.k", "p.v")
    counts = long.groupBy("k", "v").agg(F.count(F.lit(1)).alias("cnt"))
    ranked = positions(counts, [F.col("v")], ["k"], "_pos", running={"_upto": F.col("cnt")})
    avg_rank = ranked.select("k", "v", "cnt", (F.col("_upto") - F.col("cnt") + (F.col("cnt") + 1) / 2.0).alias("r"))
    ranks = _rank_rows(long, avg_rank, len(names))
    p = len(names)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(p):
        aggs.append(F.sum(F.col(str(i))).alias(f"s{i}"))
        for j in range(i, p):
            aggs.append(F.sum(F.col(str(i)) * F.col(str(j))).alias(f"q{i}_{j}"))
    st = ranks.agg(*aggs).first()
    n = st["n"]
    corr = np.eye(p)
    for i in range(p):
        for j in range(i + 1, p):
            cov = st[f"q{i}_{j}"] - st[f"s{i}"] * st[f"s{j}"] / n
            vi = st[f"q{i}_{i}"] - st[f"s{i}"] ** 2 / n
            vj = st[f"q{j}_{j}"] - st[f"s{j}"] ** 2 / n
            c = cov / math.sqrt(vi * vj) if vi > 1e-12 and vj > 1e-12 else 0.0
            corr[i, j] = corr[j, i] = c
    labels = _ward_flat_clusters(corr, 1.0)
    first_of = {}
    for i, lab in enumerate(labels):
        first_of.setdefault(lab, i)
    order = sorted(first_of.values())
    number = {labels[i]: k for k, i in enumerate(order)}
    result = [(names[i], number[labels[i]], first_of[labels[i]] == i) for i in range(p)]
    entries = F.array(*[F.struct(F.lit(a).alias("column_name"), F.lit(b).cast("int").alias("cluster"), F.lit(c).alias("kept")) for a, b, c in result])
    return df.agg(F.count(F.lit(1)).alias("_n")).select(F.inline(entries))


# ---------------------------------------------------------------- the table cleaner


class CleanerModel:
    """Frozen cleaning decisions: per column an action and an output type."""

    def __init__(self, decisions: list[tuple[str, str, str | None]], label: str, token: str = TB.MISSING_TOKEN):
        self.decisions = decisions
        self.label = label
        self.token = token

    def transform(self, df: DataFrame) -> DataFrame:
        df = TB.null_sentinels(df, self.token).filter(F.col(self.label).isNotNull())
        out = []
        types = {f.name: f.dataType for f in df.schema.fields}
        for name, action, out_type in self.decisions:
            if action != "keep":
                continue
            c = F.col(name)
            src = types[name]
            if out_type == "double" and isinstance(src, T.StringType):
                c = TB.finite_or_null(TB.parse_number(c))
            elif out_type == "double":
                c = TB.finite_or_null(c.cast("double"))
            out.append(c.alias(name))
        return df.select(*out)

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.decisions, "column_name string, action string, out_type string")


def fit_cleaner(df: DataFrame, label: str, reserve=("contact_id",), idness: float = 0.99, cat_exponent: float = 0.5) -> CleanerModel:
    """Decide per column: drop duplicates, id-like and constant columns; pick cleaned types."""
    reserved = set(reserve) | {label}
    clean = TB.null_sentinels(df).filter(F.col(label).isNotNull())
    types = {f.name: f.dataType for f in clean.schema.fields}
    cols = [c for c in clean.columns if c not in reserved]
    dup = TB.duplicate_columns(clean, cols)
    strings = [c for c in cols if isinstance(types[c], T.StringType)]
    aggs = [F.count(F.lit(1)).alias("R")]
    aggs += [F.count_distinct(c).alias(f"d{i}") for i, c in enumerate(cols)]
    aggs += [F.count_if(F.col(c).isNotNull() & TB.parse_number(F.col(c)).isNull()).alias(f"b{i}") for i, c in enumerate(strings)]
    row = clean.agg(*aggs).first()
    R = row["R"]
    nd = {c: row[f"d{i}"] for i, c in enumerate(cols)}
    bad = {c: row[f"b{i}"] for i, c in enumerate(strings)}
    decisions = []
    for c in clean.columns:
        dt = types[c]
        if c in reserved:
            decisions.append((c, "keep", dt.simpleString()))
            continue
        if c in dup:
            decisions.append((c, "drop_duplicate", None))
        elif TB.is_idlike_type(dt) and R and nd[c] / R > idness:
            decisions.append((c, "drop_idlike", None))
        elif nd[c] <= 1:
            decisions.append((c, "drop_constant", None))
        elif isinstance(dt, T.StringType):
            if nd[c] <= R**cat_exponent or bad[c] > 0:
                decisions.append((c, "keep", "string"))
            else:
                decisions.append((c, "keep", "double"))
        elif TB.is_numeric(dt):
            decisions.append((c, "keep", "double"))
        else:
            decisions.append((c, "keep", dt.simpleString()))
    return CleanerModel(decisions, label)


def clean_table(spark: SparkSession, root: str, out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Fit the cleaner on contacts, write the cleaned table and return the decisions."""
    df = _contacts(spark, root)
    model = fit_cleaner(df, "y")
    if write:
        target = out_dir or scratch_path(spark, "clean-table")
        model.table(spark).write.mode("errorifexists").parquet(f"{target}/decisions")
        model.transform(df).write.mode("errorifexists").parquet(f"{target}/cleaned")
    return df.agg(F.count(F.lit(1)).alias("_n")).select(
        F.inline(F.array(*[F.struct(F.lit(a).alias("column_name"), F.lit(b).alias("action"), F.lit(c).cast("string").alias("out_type")) for a, b, c in model.decisions]))
    )


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests

PROFILE_TARGET_SQL = """
WITH t AS (SELECT count(*) FILTER (WHERE y IS NULL) AS n_missing, count(DISTINCT y) AS n_distinct FROM contacts)
SELECT y AS value, count(*) AS count, any_value(t.n_missing) AS n_missing, any_value(t.n_distinct) AS n_distinct
FROM contacts, t WHERE y IS NOT NULL GROUP BY y ORDER BY count DESC, value LIMIT 10
"""

DATETIME_FEATURES_SQL = """
SELECT contact_id,
  CAST(year(called_at AT TIME ZONE 'UTC') AS INTEGER) AS year, CAST(month(called_at AT TIME ZONE 'UTC') AS INTEGER) AS month,
  CAST(day(called_at AT TIME ZONE 'UTC') AS INTEGER) AS day, CAST(hour(called_at AT TIME ZONE 'UTC') AS INTEGER) AS hour,
  CAST(minute(called_at AT TIME ZONE 'UTC') AS INTEGER) AS minute, CAST(second(called_at AT TIME ZONE 'UTC') AS INTEGER) AS second,
  CAST(weekofyear(called_at AT TIME ZONE 'UTC') AS INTEGER) AS week, CAST(isodow(called_at AT TIME ZONE 'UTC') - 1 AS INTEGER) AS weekday,
  CAST(dayofyear(called_at AT TIME ZONE 'UTC') AS INTEGER) AS day_of_year, isodow(called_at AT TIME ZONE 'UTC') >= 6 AS weekend,
  CAST(floor(epoch_us(called_at) / 1000000) AS BIGINT) AS epoch
FROM contacts
"""

SCALE_COLUMNS_SQL = """
WITH s AS (
  SELECT avg(duration) AS mu, stddev_pop(duration) AS sd, min(age) AS lo, max(age) AS hi,
    quantile_cont(campaign, 0.25) AS q25, quantile_cont(campaign, 0.5) AS q50, quantile_cont(campaign, 0.75) AS q75
  FROM contacts
)
SELECT contact_id,
  (duration - mu) / CASE WHEN sd IS NULL OR sd = 0 THEN 1 ELSE sd END AS duration_std,
  (age - lo) / CASE WHEN hi - lo = 0 OR hi IS NULL THEN 1 ELSE hi - lo END AS age_minmax,
  (campaign - q50) / CASE WHEN q75 - q25 = 0 OR q25 IS NULL THEN 1 ELSE q75 - q25 END AS campaign_robust
FROM contacts, s
"""

LOG_SCALE_SQL = """
WITH m AS (SELECT min(duration) AS m FROM contacts),
v AS (SELECT contact_id, ln(greatest(duration - m + 1, 1)) AS v FROM contacts, m),
s AS (SELECT avg(v) AS mu, stddev_pop(v) AS sd FROM v)
SELECT contact_id, (v - mu) / CASE WHEN sd IS NULL OR sd = 0 THEN 1 ELSE sd END AS duration_log FROM v, s
"""

IMPUTE_COLUMNS_SQL = """
WITH e AS (SELECT contact_id, age, CASE WHEN education = '\\N' THEN NULL ELSE education END AS edu FROM contacts),
m AS (SELECT avg(age) AS mean_age FROM e),
md AS (SELECT edu FROM e WHERE edu IS NOT NULL GROUP BY edu ORDER BY count(*) DESC, edu LIMIT 1)
SELECT contact_id, coalesce(CAST(age AS DOUBLE), mean_age) AS age_filled, coalesce(e.edu, md.edu) AS education_filled
FROM e, m, md
"""

DISCRETIZE_SQL = """
WITH v AS (SELECT list_sort(list(duration)) AS xs FROM contacts WHERE duration IS NOT NULL),
u AS (SELECT count(DISTINCT duration) AS u FROM contacts),
k AS (SELECT CAST(round_even(pow(u, 0.25), 0) AS INTEGER) + 1 AS k FROM u),
q AS (SELECT unnest(range(0, k + 1)) AS j, k, xs FROM v, k),
h AS (SELECT (len(xs) - 1) * (j / k) AS h, xs FROM q),
e AS (
  SELECT list_sort(list_distinct(list(
    xs[CAST(floor(h) AS INTEGER) + 1] + (h - floor(h)) * (xs[CAST(ceil(h) AS INTEGER) + 1] - xs[CAST(floor(h) AS INTEGER) + 1])
  ))) AS edges FROM h
)
SELECT contact_id,
  CASE WHEN duration IS NULL THEN NULL
       ELSE CAST(len(list_filter(edges[2:len(edges) - 1], lambda x: x <= duration)) AS INTEGER) END AS bin,
  CAST(len(edges) - 1 AS INTEGER) AS n_bins
FROM contacts, e
"""


NORMALIZE_MISSING_SQL = """
SELECT contact_id, CASE WHEN education = '\\N' THEN NULL ELSE education END AS education,
  CASE WHEN balance = '\\N' THEN NULL
       WHEN isinf(TRY_CAST(trim(balance) AS DOUBLE)) OR isnan(TRY_CAST(trim(balance) AS DOUBLE)) THEN NULL
       ELSE TRY_CAST(trim(balance) AS DOUBLE) END AS balance,
  y
FROM contacts WHERE y IS NOT NULL AND y <> '\\N'
"""

_STRING_COLUMNS = ["job", "marital", "education", "balance", "housing", "loan", "contact", "month", "poutcome", "branch_code", "notes", "job_copy", "tags", "y"]

CORRECT_TYPES_SQL = (
    "WITH r AS (SELECT count(*) AS n FROM contacts),\nc AS ("
    + "\n  UNION ALL ".join(
        f"""SELECT '{c}' AS column_name, count(DISTINCT NULLIF({c}, '\\N')) AS n_distinct,
    count(*) FILTER (WHERE NULLIF({c}, '\\N') IS NOT NULL AND TRY_CAST(trim({c}) AS DOUBLE) IS NULL) AS n_bad FROM contacts"""
        for c in _STRING_COLUMNS
    )
    + """
)
SELECT column_name, n_distinct, n_bad,
  CASE WHEN n_distinct <= pow(r.n, 0.5) THEN 'categorical' WHEN n_bad = 0 THEN 'numeric' ELSE 'text' END AS kind
FROM c, r
"""
)

_IDLIKE_COLUMNS = {
    "contact_id": True, "age": True, "job": True, "marital": True, "education": True, "balance": True, "housing": True, "loan": True,
    "contact": True, "day": True, "month": True, "duration": False, "campaign": True, "pdays": True, "previous": True, "poutcome": True,
    "called_at": False, "branch_code": True, "notes": True, "job_copy": True, "lat": False, "lon": False, "tags": True,
}

DROP_UNINFORMATIVE_COLUMNS_SQL = (
    "WITH r AS (SELECT count(*) AS n FROM contacts),\nc AS ("
    + "\n  UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct, {str(idl).lower()} AS idlike_type FROM contacts"
        for c, idl in _IDLIKE_COLUMNS.items()
    )
    + """
)
SELECT column_name, n_distinct,
  CASE WHEN n_distinct <= 1 THEN 'constant' WHEN idlike_type AND n_distinct / r.n > 0.99 THEN 'idlike' END AS reason
FROM c, r
"""
)

_NUMERIC_COLUMNS = ["age", "day", "duration", "campaign", "pdays", "previous", "lat", "lon"]

SHAPE_STATS_SQL = (
    "WITH c AS ("
    + "\n  UNION ALL ".join(
        f"""SELECT '{c}' AS column_name, avg(power(x - m, 2)) AS m2, avg(power(x - m, 3)) AS m3, avg(power(x - m, 4)) AS m4
  FROM (SELECT CAST({c} AS DOUBLE) AS x, avg(CAST({c} AS DOUBLE)) OVER () AS m FROM contacts WHERE {c} IS NOT NULL)"""
        for c in _NUMERIC_COLUMNS
    )
    + """
),
s AS (
  SELECT column_name, CASE WHEN m2 > 0 THEN m3 / pow(m2, 1.5) END AS skew, CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis FROM c
)
SELECT column_name, skew, kurtosis, coalesce(abs(skew) > 0.5 OR abs(kurtosis) > 0.5, false) AS flagged FROM s
"""
)

COVARIATE_SHIFT_SQL = """
WITH t AS (
  SELECT CAST(called_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AS INTEGER) AS is_test, * EXCLUDE (contact_id, called_at, y) FROM contacts
),
tv AS (SELECT is_test, coalesce(COLUMNS(* EXCLUDE (is_test))::VARCHAR, chr(0)) FROM t),
u AS (UNPIVOT tv ON COLUMNS(* EXCLUDE (is_test)) INTO NAME k VALUE v),
pv AS (SELECT k, v, sum(is_test) AS nt, count(*) AS na FROM u GROUP BY k, v),
ps AS (SELECT k, nt / na AS score, sum(nt) AS nt, sum(na - nt) AS nr FROM pv GROUP BY k, nt / na),
b AS (SELECT *, coalesce(sum(nr) OVER (PARTITION BY k ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM ps),
r AS (SELECT k, sum(nt * (below + 0.5 * nr)) AS u, sum(nt) AS n_test, sum(nr) AS n_train FROM b GROUP BY k)
SELECT k AS column_name, CAST(n_train AS BIGINT) AS n_train, CAST(n_test AS BIGINT) AS n_test, u / (n_test * n_train) AS auc,
  u / (n_test * n_train) > 0.7 AS flagged
FROM r
"""

ORDINAL_ENCODE_SQL = """
WITH fit AS (SELECT * FROM contacts WHERE called_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
j AS (SELECT job AS v, CAST(row_number() OVER (ORDER BY job) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT job FROM fit WHERE job IS NOT NULL)),
m AS (SELECT month AS v, CAST(row_number() OVER (ORDER BY month) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT month FROM fit WHERE month IS NOT NULL))
SELECT c.contact_id,
  CASE WHEN c.job IS NULL THEN NULL ELSE coalesce(j.code, CAST((SELECT count(*) FROM j) AS INTEGER)) END AS job_code,
  CASE WHEN c.month IS NULL THEN NULL ELSE coalesce(m.code, CAST((SELECT count(*) FROM m) AS INTEGER)) END AS month_code
FROM contacts c LEFT JOIN j ON c.job = j.v LEFT JOIN m ON c.month = m.v
"""

MULTI_VALUE_ENCODE_SQL = """
WITH t AS (SELECT contact_id, list_filter(string_split(coalesce(tags, ''), '|'), lambda x: x <> '') AS toks FROM contacts),
v AS (SELECT tok, CAST(row_number() OVER (ORDER BY tok) AS INTEGER) AS code FROM (SELECT DISTINCT unnest(toks) AS tok FROM t)),
L AS (SELECT max(len(toks)) AS L FROM t),
e AS (SELECT contact_id, toks, unnest(generate_series(1, greatest(len(toks), 1))) AS i FROM t),
c AS (
  SELECT e.contact_id, list(CASE WHEN e.i <= len(e.toks) THEN v.code END ORDER BY e.i) FILTER (WHERE e.i <= len(e.toks)) AS codes
  FROM e LEFT JOIN v ON v.tok = e.toks[e.i] GROUP BY e.contact_id
)
SELECT t.contact_id, list_concat(coalesce(c.codes, []), list_transform(range((SELECT L FROM L) - len(coalesce(c.codes, []))), lambda x: 0)) AS codes
FROM t LEFT JOIN c USING (contact_id)
"""

PREQUENTIAL_SPLIT_SQL = """
WITH n AS (SELECT count(*) AS n FROM contacts),
b AS (SELECT n, n // 5 AS block, n - 5 * (n // 5) AS rem FROM n),
k AS (SELECT unnest(range(1, 5)) AS k)
SELECT 'growing' AS strategy, CAST(k AS INTEGER) AS fold, CAST(0 AS BIGINT) AS train_start, rem + block * k - 1 AS train_end,
  rem + block * k AS test_start, rem + block * k + block - 1 AS test_end FROM b, k
UNION ALL
SELECT 'gap', CAST(k AS INTEGER), 0, CASE WHEN k - 1 = 0 THEN 0 ELSE rem + block * (k - 1) END - 1,
  rem + block * k, rem + block * k + block - 1 FROM b, k WHERE k >= 2
"""

ONE_HOT_ENCODE_SQL = """
WITH c AS (SELECT marital AS v, CAST(row_number() OVER (ORDER BY marital) - 1 AS INTEGER) AS i FROM (SELECT DISTINCT marital FROM contacts WHERE marital IS NOT NULL))
SELECT t.contact_id, c.i AS cat_index, 'marital_' || c.i || '_' || regexp_replace(c.v, '[^[:alnum:]]', '_', 'g') AS column_name,
  CAST(coalesce(t.marital = c.v, false) AS INTEGER) AS indicator
FROM contacts t, c
"""

INFER_TASK_SQL = """
SELECT 'y' AS column_name, count(DISTINCT y) AS n_distinct, CASE WHEN count(DISTINCT y) = 2 THEN 'binary' WHEN count(DISTINCT y) > 1000 THEN 'error' ELSE 'multiclass' END AS task FROM contacts
UNION ALL
SELECT 'job', count(DISTINCT job), CASE WHEN count(DISTINCT job) = 2 THEN 'binary' WHEN count(DISTINCT job) > 1000 THEN 'error' ELSE 'multiclass' END FROM contacts
UNION ALL
SELECT 'duration', count(DISTINCT duration), CASE WHEN count(DISTINCT duration) = 2 THEN 'binary' ELSE 'regression' END FROM contacts
UNION ALL
SELECT 'campaign', count(DISTINCT campaign), CASE WHEN count(DISTINCT campaign) = 2 THEN 'binary' WHEN count(DISTINCT campaign) > 1000 THEN 'regression' ELSE 'multiclass' END FROM contacts
"""


def profile_regression_target(df: DataFrame, label: str, bins: int = 10) -> DataFrame:
    """Profile of a numeric label: missing and distinct counts, min, max, mean, sample std and
    ``bins`` equal-width right-closed bins (the first also holds the minimum) with their counts."""
    st = df.agg(
        F.count_if(F.col(label).isNull()).alias("n_missing"), F.count_distinct(label).alias("n_distinct"),
        F.min(label).alias("lo"), F.max(label).alias("hi"), F.avg(label).alias("mean"), F.stddev_samp(label).alias("std"),
    ).first()
    lo, hi = float(st["lo"]), float(st["hi"])
    width = (hi - lo) / bins if hi > lo else 1.0
    b = F.when(F.col(label) <= F.lit(lo), 0).otherwise(F.least(F.ceil((F.col(label) - F.lit(lo)) / F.lit(width)) - 1, F.lit(bins - 1)))
    counts = df.filter(F.col(label).isNotNull()).groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        "bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("left"), (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("right"), "count",
        F.lit(st["n_missing"]).cast("long").alias("n_missing"), F.lit(st["n_distinct"]).cast("long").alias("n_distinct"),
        F.lit(lo).alias("min"), F.lit(hi).alias("max"), F.lit(st["mean"]).alias("mean"), F.lit(st["std"]).alias("std"),
    )

# Spark type names of the contacts columns, used by the reference SQL below
_CONTACT_TYPES = [
    ("contact_id", "bigint"), ("age", "bigint"), ("job", "string"), ("marital", "string"), ("education", "string"),
    ("balance", "string"), ("housing", "string"), ("loan", "string"), ("contact", "string"), ("day", "int"),
    ("month", "string"), ("duration", "double"), ("campaign", "int"), ("pdays", "int"), ("previous", "int"),
    ("poutcome", "string"), ("called_at", "timestamp"), ("branch_code", "string"), ("notes", "string"),
    ("job_copy", "string"), ("lat", "double"), ("lon", "double"), ("tags", "string"), ("y", "string"),
]

PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) AS n_rows, count(*) - count({c}) AS n_missing, "
    f"(count(*) - count({c})) / count(*) AS missing_ratio FROM contacts"
    for c, t in _CONTACT_TYPES
)

DOWNCAST_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value, "
    + (
        f"CASE WHEN min({c}) IS NULL THEN '{t}' WHEN min({c}) > -128 AND max({c}) < 127 THEN 'tinyint' "
        f"WHEN min({c}) > -32768 AND max({c}) < 32767 THEN 'smallint' "
        f"WHEN min({c}) > -2147483648 AND max({c}) < 2147483647 THEN 'int' ELSE 'bigint' END"
        if t in ("bigint", "int")
        else f"CASE WHEN min({c}) IS NULL THEN '{t}' WHEN min({c}) > -3.4028235e38 AND max({c}) < 3.4028235e38 THEN 'float' ELSE 'double' END"
    )
    + " AS new_type FROM contacts"
    for c, t in _CONTACT_TYPES
    if t in ("bigint", "int", "double")
)

DROP_DUPLICATE_COLUMNS_SQL = (
    "WITH eq AS (SELECT "
    + ", ".join(
        f"bool_and({a} IS NOT DISTINCT FROM {b}) AS \"{a}__{b}\""
        for j, (b, tb) in enumerate(_CONTACT_TYPES)
        for a, ta in _CONTACT_TYPES[:j]
        if ta == tb
    )
    + " FROM contacts),\npairs AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{b}' AS column_name, '{a}' AS same_as, {j * 100 + i} AS ord FROM eq WHERE \"{a}__{b}\""
        for j, (b, tb) in enumerate(_CONTACT_TYPES)
        for i, (a, ta) in enumerate(_CONTACT_TYPES[:j])
        if ta == tb
    )
    + "\n)\nSELECT DISTINCT ON (column_name) column_name, same_as FROM pairs ORDER BY column_name, ord"
)
