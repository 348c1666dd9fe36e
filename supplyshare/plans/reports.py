"""Report datasets: from the input tables to the rows each chart and card shows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from supplyshare.operators import kpis, reports
from supplyshare.plans.analytics import DEFAULT_AS_OF, buyer_keys
from supplyshare.plans.stages import MATCH_INPUTS, Stages


def _stages(spark: SparkSession, base_dir: str) -> Stages:
    return Stages(spark, base_dir).require(*MATCH_INPUTS)


def report_share_slices(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _stages(spark, base_dir)
    return reports.share_slices(kpis.participation(s.eligible, s.weights))


def report_headline_cards(spark: SparkSession, base_dir: str, report_day: dt.date = DEFAULT_AS_OF) -> DataFrame:
    s = _stages(spark, base_dir)
    return reports.headline_cards(kpis.participation(s.eligible, s.weights), report_day)


def report_top_states(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_states_chart(kpis.by_state(_stages(spark, base_dir).totals(supplier=("state",))))


def report_daily_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.daily_series_chart(kpis.daily_series(_stages(spark, base_dir).totals(kpis.day_text_key(), supplier=())))


def report_top_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_activities_chart(kpis.top_activities(_stages(spark, base_dir).totals(supplier=())))


def report_top_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_buyers_chart(kpis.top_buyers(_stages(spark, base_dir).totals(buyer_keys(), supplier=())))


def report_top_suppliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_suppliers_chart(kpis.by_supplier(_stages(spark, base_dir).totals(supplier=("legal_name",))))
