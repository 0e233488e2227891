"""Data-quality checks, payload validation and layer reconciliation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.payload import (
    HOURLY_SERIES, JSON_OPTIONS, KNOWN_TOP_LEVEL_KEYS, computed_once, looks_python_literal,
    payload_form, python_to_json_tokens,
)
from stratus.operators.checks import duplicate_keys, null_violations

# Slots a complete payload carries per hourly series: one past day and one
# forecast day.
FULL_SLOTS = 48

# Validation reasons, in the order they are tested; a payload gets the first.
QUARANTINE_REASONS = [
    "empty", "unparseable", "api_error", "missing_hourly", "short_arrays", "missing_site",
]
REQUIRED_SITE_KEYS = ["latitude", "longitude", "timezone"]


# ------------------------------------------------------------ payload shape

def payload_keys(text: Column) -> Column:
    """Key-level facts about payload text, from one parse of its top level.

    The payload and its ``hourly`` object are read as maps from key to raw
    value text, which tells present keys from absent ones (a typed parse
    cannot) without reading every cell; list lengths come from
    ``json_array_length`` on the raw list text.
    """
    def facts(top: Column, hourly: Column) -> Column:
        def series_len(name: str) -> Column:
            value = hourly[name]
            return F.when(F.ltrim(value).startswith("["), F.json_array_length(value))

        return F.struct(
            top.isNotNull().alias("is_object"),
            F.map_keys(top).alias("keys"),
            F.map_contains_key(top, "error").alias("has_error"),
            F.map_contains_key(top, "hourly").alias("has_hourly"),
            F.map_keys(hourly).alias("hourly_keys"),
            *[series_len(n).alias(f"len_{n}") for n in HOURLY_SERIES],
            *[top[k].isNotNull().alias(f"has_{k}") for k in REQUIRED_SITE_KEYS],
        )

    def as_map(json_text: Column) -> Column:
        return F.from_json(json_text, "map<string,string>", JSON_OPTIONS)

    return computed_once(as_map(python_to_json_tokens(text)), lambda top: computed_once(
        as_map(top["hourly"]), lambda hourly: facts(top, hourly)))


def payload_shape(text: Column) -> Column:
    """``payload_keys`` plus the text form (json, python or invalid)."""
    return computed_once(payload_keys(text), lambda keys: keys.withField("form", payload_form(text)))


def quarantine_reason(text: Column) -> Column:
    """First failing validation reason for payload text, NULL when valid."""
    def reason(s: Column) -> Column:
        lens = [s[f"len_{n}"] for n in HOURLY_SERIES]
        any_missing_series = F.lit(False)
        any_short = F.lit(False)
        for length in lens:
            any_missing_series = any_missing_series | length.isNull()
            any_short = any_short | (length < F.lit(FULL_SLOTS))
        missing_site = F.lit(False)
        for k in REQUIRED_SITE_KEYS:
            missing_site = missing_site | ~s[f"has_{k}"]
        return (
            F.when(text.isNull() | text.rlike(r"(?U)^\s*$"), F.lit("empty"))
            .when(~F.coalesce(s["is_object"], F.lit(False)), F.lit("unparseable"))
            .when(s["has_error"], F.lit("api_error"))
            .when(~s["has_hourly"] | any_missing_series, F.lit("missing_hourly"))
            .when(any_short, F.lit("short_arrays"))
            .when(missing_site, F.lit("missing_site"))
        )

    return computed_once(payload_keys(text), reason)


def tag_payloads(raw: DataFrame) -> DataFrame:
    """Raw rows with ``reason``: the first failing check, NULL when valid."""
    return raw.withColumn("reason", quarantine_reason(F.col("raw_json_response")))


def bad_payloads(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reason").isNotNull())


def valid_payloads(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reason").isNull()).drop("reason")


def quarantine_bad_payloads(raw: DataFrame) -> DataFrame:
    """Raw rows that cannot yield readings, each with its first failing reason."""
    return bad_payloads(tag_payloads(raw))


def split_valid_payloads(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with reason).

    Each reads the raw rows anew: their text is far larger than the table it comes
    from, so validating it twice is cheaper than keeping it.
    """
    tagged = tag_payloads(raw)
    return valid_payloads(tagged), bad_payloads(tagged)


def payload_schema_drift(raw: DataFrame) -> DataFrame:
    """Monthly profile of payload shapes by month of fetch time."""
    s = F.col("_shape")
    extra_top = F.exists(s["keys"], lambda k: ~k.isin(*KNOWN_TOP_LEVEL_KEYS))
    extra_hourly = F.exists(s["hourly_keys"], lambda k: ~k.isin(*HOURLY_SERIES))
    shaped = raw.select(
        F.trunc("fetch_time", "month").cast("date").alias("fetch_month"),
        payload_shape(F.col("raw_json_response")).alias("_shape"),
    )
    obj = F.coalesce(s["is_object"], F.lit(False))
    time_len = s["len_time"]
    return shaped.groupBy("fetch_month").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count_if(s["form"] == "json").alias("json"),
        F.count_if(s["form"] == "python").alias("python"),
        F.count_if(s["form"] == "invalid").alias("invalid"),
        F.count_if(obj & s["has_error"]).alias("api_error"),
        F.count_if(obj & ~s["has_hourly"]).alias("missing_hourly"),
        F.count_if(obj & time_len.isNotNull() & (time_len != FULL_SLOTS)).alias("odd_length"),
        F.count_if(obj & (F.coalesce(extra_top, F.lit(False))
                          | F.coalesce(extra_hourly, F.lit(False)))).alias("extra_fields"),
    )


def python_literal_share(raw: DataFrame) -> DataFrame:
    """Share of payloads stored as Python literals, by month (migration aid)."""
    return raw.groupBy(F.trunc("fetch_time", "month").cast("date").alias("fetch_month")).agg(
        F.avg(looks_python_literal(F.col("raw_json_response")).cast("double")).alias("share"))


# ------------------------------------------------------------------ dedupe

def row_fingerprint(*cols: str) -> Column:
    """128-bit fingerprint of whole rows, NULL-aware and unambiguous.

    Each value is length-prefixed, so no two different rows share an
    encoding; NULL is a distinct marker.  Comparing fingerprints instead of
    payload text keeps multi-kilobyte strings out of shuffles.
    """
    parts = [F.coalesce(F.concat(F.length(F.col(c).cast("string")).cast("string"), F.lit(":"),
                                 F.col(c).cast("string")), F.lit("N")) for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def dedupe_raw_fetches(raw: DataFrame) -> DataFrame:
    """One row per exactly repeated raw row, with the number of copies."""
    return raw.groupBy("fetch_time", "raw_json_response", "insertion_source").agg(
        F.count(F.lit(1)).alias("copies"))


# --------------------------------------------------------- declared checks

def check_not_null(fact: DataFrame) -> DataFrame:
    """Fact rows breaking the fact's not-null rules, naming the NULL columns."""
    return null_violations(fact, ["weather_reading_sk", "date_sk", "location_sk"])


def check_unique(stage: DataFrame) -> DataFrame:
    """Staging hour values occurring more than once (the declared rule)."""
    return duplicate_keys(stage, ["hourly_time"], count_name="n")


def layer_rule_counts(layer: DataFrame, not_null: list[str], unique: list[str]) -> DataFrame:
    """One row: NULL count per ``not_null`` column, duplicated values per ``unique`` one.

    Everything comes from one pass over the layer: a grouping-sets
    aggregate with an empty set (for the NULL counts) and one set per unique
    column (values and their counts), then a one-row summary of that.
    """
    null_aggs = [F.count_if(F.col(c).isNull()).alias(f"_null_{i}")
                 for i, c in enumerate(not_null)]
    if not unique:
        return layer.agg(*null_aggs) if null_aggs else layer.limit(0).agg(F.count(F.lit(1)))
    n = len(unique)
    all_bits = (1 << n) - 1
    grouped = layer.groupingSets([[]] + [[c] for c in unique], *unique).agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("_n"), *null_aggs)
    summary = []
    for i in range(len(not_null)):
        # An empty layer has no groups at all, and so no NULLs.
        nulls = F.max(F.when(F.col("_gid") == all_bits, F.col(f"_null_{i}")))
        summary.append(F.coalesce(nulls, F.lit(0)).alias(f"_null_{i}"))
    for j, c in enumerate(unique):
        gid = all_bits & ~(1 << (n - 1 - j))
        summary.append(F.count_if((F.col("_gid") == gid) & F.col(c).isNotNull()
                                  & (F.col("_n") > 1)).alias(f"_dup_{j}"))
    return grouped.agg(*summary)


def quality_report(layers: Mapping[str, DataFrame], rules: DataFrame) -> DataFrame:
    """Evaluate declared not-null and uniqueness rules against built layers.

    The rule table is configuration (a few dozen rows), so it is read to the
    driver to plan one pass per layer covering all of that layer's rules;
    table data never leaves the executors.  A rule naming an unknown layer
    or column gets status ``error`` and NULL failures.
    """
    spark = rules.sparkSession
    rule_rows = rules.select("rule_id", "model_name", "column_name", "rule_name").collect()
    by_layer: dict[str, list] = {}
    for r in rule_rows:
        by_layer.setdefault(r["model_name"], []).append(r)
    parts: list[DataFrame] = []
    for layer_name, layer_rules in by_layer.items():
        layer = layers.get(layer_name)
        if layer is None:
            continue
        columns = set(layer.columns)
        known = [r for r in layer_rules if r["column_name"] in columns]
        not_null = list(dict.fromkeys(r["column_name"] for r in known
                                      if r["rule_name"] == "not_null"))
        unique = list(dict.fromkeys(r["column_name"] for r in known if r["rule_name"] == "unique"))
        if not not_null and not unique:
            continue
        counts = layer_rule_counts(layer, not_null, unique)
        results = []
        for r in known:
            if r["rule_name"] == "not_null":
                value = F.col(f"_null_{not_null.index(r['column_name'])}")
            elif r["rule_name"] == "unique":
                value = F.col(f"_dup_{unique.index(r['column_name'])}")
            else:
                continue
            results.append(F.struct(F.lit(r["rule_id"]).cast("bigint").alias("rule_id"),
                                    value.cast("bigint").alias("failures")))
        parts.append(counts.select(F.inline(F.array(*results))))
    if parts:
        results_df = parts[0]
        for p in parts[1:]:
            results_df = results_df.unionByName(p)
    else:
        results_df = spark.createDataFrame([], "rule_id bigint, failures bigint")
    joined = rules.join(F.broadcast(results_df), "rule_id", "left")
    return joined.select(
        "rule_id", "model_name", "column_name", "rule_name", "failures",
        F.when(F.col("failures").isNull(), F.lit("error"))
        .when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )


def layer_reconciliation(stage_dates: DataFrame, fact: DataFrame, mart: DataFrame) -> DataFrame:
    """Rows per local date at staging, fact and mart.

    ``stage_dates`` holds one row per staging row with ``local_date`` and a
    ``fetch_fingerprint`` of its raw row; ``fact`` holds fact rows with the
    winner's ``local_date``; ``mart`` holds ``reading_date``.  Each side is
    counted per date (combined map-side) before the small per-date results
    are joined; NULL dates are matched null-safely where the rule asks.
    """
    staging_counts = stage_dates.groupBy("local_date").agg(
        F.count(F.lit(1)).alias("staging_rows"))
    fetches = (stage_dates.select("local_date", "fetch_fingerprint").distinct()
               .groupBy("local_date").agg(F.count(F.lit(1)).alias("distinct_fetches")))
    fact_counts = fact.groupBy("local_date").agg(F.count(F.lit(1)).alias("fact_rows"))
    mart_counts = (mart.where(F.col("reading_date").isNotNull())
                   .groupBy(F.col("reading_date").alias("local_date"))
                   .agg(F.count(F.lit(1)).alias("mart_rows")))
    out = staging_counts
    for side in (fetches, fact_counts, mart_counts):
        other = side.withColumnRenamed("local_date", "_d")
        out = out.join(other, out["local_date"].eqNullSafe(other["_d"]), "left").drop("_d")
    return out.select(
        "local_date", "staging_rows",
        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
        F.coalesce("mart_rows", F.lit(0)).cast("bigint").alias("mart_rows"),
        F.coalesce("distinct_fetches", F.lit(0)).cast("bigint").alias("distinct_fetches"),
    )


# Equivalent SQL (DuckDB) for the raw-row dedupe, over ``forecast_raw``.
DEDUPE_RAW_SQL = """
SELECT fetch_time, raw_json_response, insertion_source, COUNT(*) AS copies
FROM forecast_raw
GROUP BY ALL
"""
