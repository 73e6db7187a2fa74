"""Sale-time parsing and calendar columns.

Sale times arrive as text 'M/D/YYYY H:MM', optionally zero-padded, with
trailing ':SS' seconds, or as a date alone. They are UTC. Every calendar
column is built from the parsed fields rather than from a session-zone
rendering of the timestamp, so results do not depend on
spark.sql.session.timeZone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# month/day/year, an optional hour:minute and optional seconds.
SALE_TIME_PATTERN = (
    r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
    r"(?: ([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?)?\z"
)


_PARTS = "_st_parts"
_FIELDS = ["_st_month", "_st_day", "_st_year", "_st_hour", "_st_minute", "_st_second"]
_OK = "_st_ok"
_KEEP = "_st_keep"


def _with_fields(df: DataFrame, text: Column) -> DataFrame:
    """Add the text parts of a well-formed sale time as integer columns
    (hour, minute and second 0 when absent; all NULL for another shape).

    Each step is its own projection: Spark does not merge a projection into
    the next when that would repeat a costly expression, so the regex match
    and split run once per row.
    """
    text = text.cast("string")
    with_parts = df.withColumn(_PARTS, F.split(F.when(text.rlike(SALE_TIME_PATTERN), text), "[/ :]"))
    parts = F.col(_PARTS)

    def part(i: int, default: bool) -> Column:
        value = F.try_element_at(parts, F.lit(i)).cast("int")
        if default:
            value = F.when(parts.isNotNull(), F.coalesce(value, F.lit(0)))
        return value

    return with_parts.withColumns(
        {name: part(i + 1, i >= 3) for i, name in enumerate(_FIELDS)}).drop(_PARTS)


def _ok_expr(text: Column) -> Column:
    m, d, y, h, mi, s = (F.col(c) for c in _FIELDS)
    month_ok = (y >= 1) & (m >= 1) & (m <= 12)
    days_in_month = F.day(F.last_day(F.when(month_ok, F.make_date(y, m, F.lit(1)))))
    ok = month_ok & (d >= 1) & (d <= days_in_month) & (h < 24) & (mi < 60) & (s < 60)
    return F.when(text.isNotNull(), F.coalesce(ok, F.lit(False)))


def with_sale_time_validity(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add boolean column `name`: whether the text is month/day/year with an
    optional hour:minute and optional ':SS' (fields of one or two digits, a
    four-digit year) forming a real date and time. NULL for NULL text."""
    checked = _with_fields(df, text).withColumn(name, _ok_expr(text.cast("string")) & _fence())
    return checked.drop(*_FIELDS)


def _fence() -> Column:
    """Always true. spark_partition_id() is not deterministic, so Catalyst
    neither pushes later filters below the projection that holds it nor merges
    it into the next one. Without this, a filter on a derived column (say,
    sale_date IS NOT NULL) is rewritten in terms of the raw text and repeats
    the whole parse many times over."""
    return F.spark_partition_id() >= 0


SALE_TIME_COLUMNS = ["parsed_ts", "sale_date", "sale_time", "sale_year", "sale_month",
                     "sale_week", "ts_key_text"]


def with_sale_time(df: DataFrame, text: Column, fail_on_bad: bool = True) -> DataFrame:
    """Add the columns derived from a sale-time text: parsed_ts (UTC instant,
    seconds dropped), sale_date, sale_time 'HH:mm:ss', sale_year, sale_month,
    ISO sale_week and ts_key_text 'yyyy-MM-dd HH:mm:ss+00'.

    With fail_on_bad, a present text that is not a valid sale time raises
    when the row is computed, so a job never loads a line with an unreadable
    time; without it, such times give NULLs. The instant is built from epoch
    days and clock fields, so no session time zone is involved.
    """
    text = text.cast("string")
    fields = _with_fields(df, text).withColumn(_OK, _ok_expr(text))
    ok = F.col(_OK)
    if fail_on_bad:
        keep = F.when(text.isNotNull() & ~ok,
                      F.raise_error(F.concat(F.lit("unparseable sale time: "), text))).otherwise(ok)
    else:
        keep = ok
    kept = fields.withColumn(_KEEP, F.coalesce(keep, F.lit(False)) & _fence())
    valid = {c: F.when(F.col(_KEEP), F.col(c)) for c in _FIELDS}
    dated = kept.withColumns({
        "sale_year": valid["_st_year"],
        "sale_month": valid["_st_month"],
        "sale_date": F.make_date(valid["_st_year"], valid["_st_month"], valid["_st_day"]),
        "_st_h": valid["_st_hour"],
        "_st_mi": valid["_st_minute"],
    })
    hour, minute, sale_date = F.col("_st_h"), F.col("_st_mi"), F.col("sale_date")
    seconds = (F.unix_date(sale_date).cast("long") * 86400
               + hour.cast("long") * 3600 + minute.cast("long") * 60)
    sale_time = F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":"),
                         F.lpad(minute.cast("string"), 2, "0"), F.lit(":00"))
    out = dated.withColumns({
        "parsed_ts": F.timestamp_seconds(seconds),
        "sale_time": sale_time,
        "sale_week": F.weekofyear(sale_date),
    }).withColumn(
        "ts_key_text", F.concat(sale_date.cast("string"), F.lit(" "), F.col("sale_time"), F.lit("+00")))
    return out.drop(*_FIELDS, _OK, _KEEP, "_st_h", "_st_mi")


def iso_year(date_col: Column) -> Column:
    """ISO-8601 week-numbering year of a date (2024-12-30 is in 2025)."""
    # The Thursday of a date's ISO week decides the week's year.
    thursday = F.date_add(date_col, 4 - iso_day_of_week(date_col))
    return F.year(thursday)


def iso_day_of_week(date_col: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return ((F.dayofweek(date_col) + 5) % 7 + 1).cast("int")


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, so calendar months subtract as integers."""
    return year * 12 + (month - 1)
