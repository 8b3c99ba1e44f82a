"""Extract: from point-of-sale API pages to the 37-column landing layout.

Page bodies are JSON text.  They are parsed once into a VARIANT, so dirty
shapes (truncated JSON, a string where an array belongs, NULL elements,
numbers sent as strings or junk) are handled by typed `try_variant_get`
lookups instead of a per-row Python parser.  Everything stays JVM-side.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocksight.functions import canon_code, lenient_double
from stocksight.schema import (
    ACTIVITY_COLUMNS,
    LANDED_COLUMNS,
    MEASURE_COLUMNS,
    RECORD_MEASURE_FIELDS,
    RECORD_TEXT_FIELDS,
)


def is_object(v: Column) -> Column:
    """True when a VARIANT holds a JSON object (NULL-safe: False for NULL)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _field_text(v: Column, field: str) -> Column:
    return F.try_variant_get(v, f"$.{field}", "string")


def parse_page(body: Column) -> Column:
    """The page's JSON value as a VARIANT, NULL when the body is anything more or less than one value.

    The parser stops after the first value, so the body is read as an array's first
    element: text after it then breaks the array or moves the mark that ends it.
    """
    mark = "end of page"
    parts = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{mark}"]')))
    whole = F.try_variant_get(parts, "$[1]", "string") == mark
    return F.when(whole, F.try_variant_get(parts, "$[0]", "variant"))


def judged_pages(pages: DataFrame) -> DataFrame:
    """Every recorded page with its parsed body, and `ok` when its status is 200 and its body is a JSON object."""
    df = pages.withColumn("_v", parse_page(F.col("body")))
    return df.withColumn("ok", F.coalesce(F.col("status") == 200, F.lit(False)) & is_object(F.col("_v")))


def paged_scan(pages: DataFrame) -> DataFrame:
    """Every page that a request's cursor reaches, with its outcome.

    A request's scan ends at its first failed page or at a page whose lastKey is
    missing, NULL or ''; pages before a failure are kept.  The per-request stop
    is a window over request_id, whose pages are few.
    """
    last_key = _field_text(F.col("_v"), "lastKey")
    df = judged_pages(pages).withColumn("_stop", ~F.col("ok") | last_key.isNull() | (last_key == ""))
    w = Window.partitionBy("request_id")
    stop_no = F.min(F.when(F.col("_stop"), F.col("page_no"))).over(w)
    return (
        df.withColumn("_stop_no", stop_no)
        .filter(F.col("_stop_no").isNull() | (F.col("page_no") <= F.col("_stop_no")))
        .drop("_stop", "_stop_no")
    )


def page_records(scan: DataFrame) -> DataFrame:
    """One row per JSON object in `data` of each ok page, stamped with the request's store and day.

    `record_pos` is the element's position in `data` from 0; strings, numbers
    and NULLs in the array are skipped, a missing or NULL `data` gives nothing.
    """
    data = F.try_variant_get(F.col("_v"), "$.data", "array<variant>")
    return (
        scan.filter("ok")
        .select(
            "request_id", "run_date", "page_no", "branch", "day",
            F.posexplode(data).alias("record_pos", "record"),
        )
        .filter(is_object(F.col("record")))
        .withColumn("record_pos", F.col("record_pos").cast("int"))
    )


def _activities(record: Column) -> Column:
    """The record's activities as array<struct<type, quantity, cost>>, objects only; NULL when not an array."""
    arr = F.try_variant_get(record, "$.activities", "array<variant>")
    objs = F.filter(arr, lambda x: is_object(x))
    return F.transform(
        objs,
        lambda x: F.struct(
            _field_text(x, "type").alias("type"),
            lenient_double(_field_text(x, "quantity")).alias("quantity"),
            lenient_double(_field_text(x, "cost")).alias("cost"),
        ),
    )


def explode_activities(records: DataFrame) -> DataFrame:
    """One row per activity object of each record, quantity and cost typed (junk and NaN give 0)."""
    return records.select(
        "request_id", "page_no", "record_pos",
        F.explode(_activities(F.col("record"))).alias("a"),
    ).select(
        "request_id", "page_no", "record_pos",
        F.col("a.type").alias("activity_type"),
        F.col("a.quantity").alias("quantity"),
        F.col("a.cost").alias("cost"),
    )


def _type_is(kind: str):
    # One-argument predicate: a two-argument lambda would receive the element's index.
    return lambda a: a["type"] == F.lit(kind)


def activity_totals(acts: Column) -> dict[str, Column]:
    """Per landed column, the sum over a record's parsed activities of exactly that type (case-sensitive).

    Array functions sum inside the row, so the pivot needs no shuffle and no
    row id; other activity types are ignored.
    """
    out = {}
    for kind, (qty_col, cost_col) in ACTIVITY_COLUMNS.items():
        same = F.filter(acts, _type_is(kind))
        out[qty_col] = F.coalesce(F.aggregate(same, F.lit(0.0), lambda acc, a: acc + a["quantity"]), F.lit(0.0))
        out[cost_col] = F.coalesce(F.aggregate(same, F.lit(0.0), lambda acc, a: acc + a["cost"]), F.lit(0.0))
    return out


def pivot_activities(records: DataFrame) -> DataFrame:
    """Per record, quantity and cost totals of the eight activity types; row count unchanged."""
    # A projection of its own, so that each record is parsed once for all sixteen columns.
    parsed = records.select("request_id", "page_no", "record_pos", _activities(F.col("record")).alias("_activities"))
    totals = activity_totals(F.col("_activities"))
    return parsed.select(
        "request_id", "page_no", "record_pos",
        *[v.alias(k.lower()) for k, v in totals.items()],
    )


def store_directory(directory: DataFrame, require_rows: bool = True) -> DataFrame:
    """One row per canonical store code, with the name of its first listing ('' for NULL).

    Codes are stripped of edge white space and upper-cased; blank codes are
    dropped.  No usable store is an error, not an empty result.
    """
    df = (
        directory.withColumn("store_code", canon_code("store_code"))
        .filter(F.col("store_code").isNotNull() & (F.col("store_code") != ""))
        .groupBy("store_code")
        .agg(F.min_by(F.struct("store_name"), "list_pos").alias("_first"))
        .select("store_code", F.coalesce(F.col("_first.store_name"), F.lit("")).alias("store_name"))
    )
    if require_rows and df.limit(1).count() == 0:
        raise ValueError("the store directory holds no usable store")
    return df


def branch_label(name: Column) -> Column:
    """'Central Store' when the name contains 'warehouse' in any case, else 'Outlet'."""
    return F.when(F.coalesce(F.lower(name).contains("warehouse"), F.lit(False)), F.lit("Central Store")).otherwise(
        F.lit("Outlet")
    )


def label_stores(stores: DataFrame) -> DataFrame:
    return stores.withColumn("branch_label", branch_label(F.col("store_name")))


def join_store_name(records: DataFrame, stores: DataFrame) -> DataFrame:
    """Attach the directory's store name by canonical code; no match gives ''.

    The directory holds one row per code, so no record is lost or doubled.
    """
    s = stores.select(F.col("store_code").alias("_code"), F.col("store_name"))
    r = records.withColumn("store_code", canon_code("branch"))
    return r.join(s, r["store_code"] == s["_code"], "left").drop("_code").withColumn(
        "store_name", F.coalesce(F.col("store_name"), F.lit(""))
    )


def conform_landing(named_records: DataFrame) -> DataFrame:
    """Records (with store name) to the 37-column landing layout, measures coerced.

    Text fields: a JSON string as is, another scalar as its text, missing or
    NULL as ''.  Measures that do not parse, or are NaN, missing or NULL, are 0.
    Rows with an unparseable date are dropped.
    """
    rec = F.col("record")
    totals = activity_totals(F.col("_activities"))
    exprs = {
        "Date": F.date_format("day", "yyyy-MM-dd"),
        "Store_Name": F.col("store_name"),
        "Store_Code": F.col("store_code"),
        "Branch_Labels": branch_label(F.col("store_name")),
    }
    for col, field in RECORD_TEXT_FIELDS.items():
        exprs[col] = F.coalesce(_field_text(rec, field), F.lit(""))
    for col, field in RECORD_MEASURE_FIELDS.items():
        exprs[col] = lenient_double(_field_text(rec, field))
    exprs.update(totals)
    assert set(exprs) == set(LANDED_COLUMNS)
    # Activities are parsed once, in a projection of their own.
    parsed = named_records.filter(F.col("day").isNotNull()).withColumn("_activities", _activities(rec))
    return parsed.select(
        *[exprs[c].cast("double").alias(c) if c in MEASURE_COLUMNS else exprs[c].alias(c) for c in LANDED_COLUMNS]
    )


def request_window(
    start: dt.date | None = None,
    end: dt.date | None = None,
    days_back: int | None = None,
    exclude_today: bool = True,
    today: dt.date | None = None,
    default_days_back: int = 5,
    zone: str | None = None,
) -> tuple[dt.date, dt.date]:
    """First and last business date of a run: the two that are given, or the latest `days_back` days.

    The latest day is yesterday, or today unless it is excluded; 0 days back means
    the default.  `zone` names the time zone whose date is today, else the
    machine's is taken.  A window without a day raises an error.
    """
    if start is None and end is None:
        today = today or dt.datetime.now(ZoneInfo(zone) if zone else None).date()
        end = today - dt.timedelta(days=int(exclude_today))
        start = end - dt.timedelta(days=(days_back or default_days_back) - 1)
    elif start is None or end is None:
        raise ValueError(f"a window has a first and a last day, got {start} and {end}")
    if start > end:
        raise ValueError(f"no day lies from {start} to {end}")
    return start, end


def request_grid(stores: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every store code times every date of the window: one row per request to make."""
    dates = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return stores.select("store_code", F.explode(dates).alias("request_date")).distinct()


def objects_of(body: str) -> Column:
    """How many JSON objects the `data` of a parsed page holds."""
    data = F.try_variant_get(F.col(body), "$.data", "array<variant>")
    return F.coalesce(F.size(F.filter(data, lambda x: is_object(x))), F.lit(0))


def request_outcomes(scan: DataFrame) -> DataFrame:
    """Per request: failed when any of its pages failed; rows are the objects on all its ok pages, before and after a failure."""
    n_objects = F.col("objects") if "objects" in scan.columns else objects_of("_v")
    return scan.groupBy("run_date", "day", "request_id").agg(
        F.sum(F.when(F.col("ok"), n_objects).otherwise(0)).cast("long").alias("rows"),
        (~F.bool_and("ok")).alias("failed"),
    )


def latest_answers(pages: DataFrame, grid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The recorded pages that answer a grid of (store_code, request_date), and the outcome of each of its requests.

    The answer to a request is the one recorded last for its store and day, in any
    run; a request without an answer has failed.
    """
    pages = pages.withColumn("store_code", canon_code("branch"))
    wanted = grid.select("store_code", F.col("request_date").alias("day"))
    answers = pages.join(wanted, ["store_code", "day"], "left_semi").groupBy("store_code", "day").agg(
        F.max(F.struct("run_date", "request_id")).alias("last")).select("store_code", "day", "last.request_id")
    judged = judged_pages(pages.join(answers, ["store_code", "day", "request_id"], "left_semi"))
    found = request_outcomes(judged).select("request_id", "rows", "failed")
    outcomes = wanted.join(answers, ["store_code", "day"], "left").join(found, "request_id", "left").select(
        "day", F.struct("store_code", "day").alias("request_id"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), F.coalesce("failed", F.lit(True)).alias("failed"))
    return judged, outcomes


def fetch_summary(outcomes: DataFrame) -> DataFrame:
    """Rows, attempts and failures per requested day, plus a total row with day NULL."""
    per_day = outcomes.groupBy("day").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count("request_id").alias("attempts"),
        F.count_if("failed").alias("failures"),
    )
    total = per_day.agg(
        F.lit(None).cast("date").alias("day"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("attempts"), F.lit(0)).cast("long").alias("attempts"),
        F.coalesce(F.sum("failures"), F.lit(0)).cast("long").alias("failures"),
    )
    return per_day.unionByName(total)


def gate_columns(attempts: Column, failures: Column, rows: Column, max_failure_percent: float) -> dict[str, Column]:
    """Verdict of the fetch gate: abort on no attempts, a failure rate above the limit, or no rows with failures."""
    pct = F.when(attempts > 0, failures.cast("double") / attempts * 100)
    reason = (
        F.when(attempts == 0, F.lit("no_attempts"))
        .when(pct > max_failure_percent, F.lit("failure_rate"))
        .when((rows == 0) & (failures > 0), F.lit("no_rows"))
    )
    return {
        "failure_percent": pct,
        "verdict": F.when(reason.isNull(), F.lit("pass")).otherwise(F.lit("abort")),
        "reason": reason,
    }


def fetch_gate(outcomes: DataFrame, run_date: dt.date, max_failure_percent: float = 10.0) -> DataFrame:
    """One row judging the whole run: attempts, failures, rows, failure percent, verdict and reason."""
    tot = outcomes.agg(
        F.count("request_id").alias("attempts"),
        F.count_if("failed").alias("failures"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
    )
    g = gate_columns(F.col("attempts"), F.col("failures"), F.col("rows"), max_failure_percent)
    return tot.select(
        F.lit(run_date).cast("date").alias("run_date"),
        "attempts", "failures", "rows",
        g["failure_percent"].alias("failure_percent"), g["verdict"].alias("verdict"), g["reason"].alias("reason"),
    )


def fetch_gate_per_date(outcomes: DataFrame, max_failure_percent: float = 10.0) -> DataFrame:
    """The fetch gate judged per requested date rather than for the whole run.

    A run-level gate lets one date fail entirely in a long window and still
    pass; judged per date, that date aborts on its own.
    """
    per_day = outcomes.groupBy("run_date", "day").agg(
        F.count("request_id").alias("attempts"),
        F.count_if("failed").alias("failures"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
    )
    g = gate_columns(F.col("attempts"), F.col("failures"), F.col("rows"), max_failure_percent)
    return per_day.select("run_date", "day", "attempts", "failures", "rows",
                          *[v.alias(k) for k, v in g.items()])
