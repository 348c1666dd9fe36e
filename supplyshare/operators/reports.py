"""Report datasets: the rows each chart and card of the report shows.

Every dataset is computed on Spark from the KPI tables through to display
labels; rendering is left to whatever draws the chart.  An empty KPI gives an
empty, typed DataFrame (the chart's "no data" case).  Rankings re-sort with
explicit tie keys and never trust stored order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyshare.functions.dates import display_date
from supplyshare.functions.formats import (
    clamp_share,
    clean_label,
    count_label,
    currency_label,
    label_or_code,
    millions,
    percent_label,
    zero_if_missing,
)

# Amount captions of the participation slices: the segment's contract count
# ("with micro-entrepreneurs") and the total contract count ("contracts").
SEGMENT_COUNT_CAPTION = " com MEI"
TOTAL_COUNT_CAPTION = " contratos"


def _ranked_ascending(top: DataFrame, tie_keys: Sequence[str]) -> DataFrame:
    """Number rows of a small top-k table by value ascending, ties kept in key order.

    The input is already cut to k rows, so the single-partition window here
    sees at most k rows.
    """
    w = Window.orderBy(F.asc("total_value"), *[F.asc_nulls_last(c) for c in tie_keys])
    return top.withColumn("position", F.row_number().over(w))


def top_ascending(kpi: DataFrame, k: int, tie_keys: Sequence[str]) -> DataFrame:
    """The k rows with the largest value (ties on ``tie_keys``, nulls last), numbered ascending."""
    order = [F.desc("total_value")] + [F.asc_nulls_last(c) for c in tie_keys]
    return _ranked_ascending(kpi.orderBy(*order).limit(k), tie_keys)


def _value_columns() -> list[Column]:
    return [
        F.col("total_value"),
        millions("total_value").alias("value_millions"),
        currency_label(F.coalesce(F.col("total_value").cast("double"), F.lit(0.0))).alias("value_label"),
    ]


def top_states_chart(by_state: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_ascending(by_state, k, ["state"])
    return ranked.select(F.col("position").cast("int"), "state", *_value_columns()).orderBy("position")


def top_activities_chart(top_activities: DataFrame, k: int = 15) -> DataFrame:
    ranked = top_ascending(top_activities, k, ["activity_code", "activity_description"])
    return ranked.select(
        F.col("position").cast("int"),
        "activity_code",
        label_or_code("activity_description", "activity_code").alias("label"),
        *_value_columns(),
    ).orderBy("position")


def top_buyers_chart(top_buyers: DataFrame, k: int = 15) -> DataFrame:
    ranked = top_ascending(top_buyers, k, ["buyer_id", "buyer_name"])
    return ranked.select(
        F.col("position").cast("int"),
        "buyer_id",
        clean_label("buyer_name").alias("buyer_label"),
        *_value_columns(),
    ).orderBy("position")


def top_suppliers_chart(by_supplier: DataFrame, k: int = 15) -> DataFrame:
    ranked = top_ascending(by_supplier, k, ["supplier_tax_id", "supplier_name"])
    return ranked.select(
        F.col("position").cast("int"),
        "supplier_tax_id",
        clean_label("supplier_name").alias("supplier_label"),
        *_value_columns(),
    ).orderBy("position")


def daily_series_chart(daily: DataFrame) -> DataFrame:
    return daily.select("day", millions("total_value").alias("value_millions"))


def share_slices(participation: DataFrame) -> DataFrame:
    """Four pie slices (contracts and value, segment and other) from the participation row.

    Shares are clamped to [0.0001, 0.9999] and the segment label shows the
    clamped share.  No rows when both shares are 0.
    """
    p = participation.select(
        clamp_share("share_contracts").alias("s_contracts"),
        clamp_share("share_value").alias("s_value"),
        zero_if_missing("share_contracts").alias("raw_contracts"),
        zero_if_missing("share_value").alias("raw_value"),
        F.coalesce("segment_contracts", F.lit(0)).alias("seg_n"),
        F.coalesce("total_contracts", F.lit(0)).alias("tot_n"),
        F.coalesce(F.col("segment_value").cast("double"), F.lit(0.0)).alias("seg_v"),
        F.coalesce(F.col("total_value").cast("double"), F.lit(0.0)).alias("tot_v"),
    ).where((F.col("raw_contracts") != 0) | (F.col("raw_value") != 0))

    def slice_(measure: str, part: str, share: Column, pct: Column | None, amount: Column) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"),
            F.lit(part).alias("slice"),
            share.cast("double").alias("share"),
            (pct if pct is not None else F.lit(None).cast("string")).alias("pct_label"),
            amount.alias("amount_label"),
        )

    sc, sv = F.col("s_contracts"), F.col("s_value")
    slices = F.array(
        slice_("contracts", "segment", sc, percent_label(sc), F.concat(count_label("seg_n"), F.lit(SEGMENT_COUNT_CAPTION))),
        slice_("contracts", "other", 1 - sc, None, F.concat(count_label("tot_n"), F.lit(TOTAL_COUNT_CAPTION))),
        slice_("value", "segment", sv, percent_label(sv), currency_label("seg_v")),
        slice_("value", "other", 1 - sv, None, currency_label("tot_v")),
    )
    return p.select(F.inline(slices))


def headline_cards(participation: DataFrame, report_day: dt.date | str) -> DataFrame:
    """The report's four headline figures, formatted, with the report date as dd/MM/yyyy."""
    day = dt.date.fromisoformat(report_day) if isinstance(report_day, str) else report_day

    def card(name: str, text: Column) -> Column:
        return F.struct(F.lit(name).alias("card"), text.alias("value_text"))

    cards = F.array(
        card("share_contracts", percent_label(zero_if_missing("share_contracts"))),
        card("share_value", percent_label(zero_if_missing("share_value"))),
        card("segment_value", currency_label(zero_if_missing("segment_value"))),
        card("segment_contracts", count_label(F.coalesce("segment_contracts", F.lit(0)))),
    )
    return participation.select(F.inline(cards)).withColumn("report_date", display_date(F.lit(day)))
