"""Tests for the physical plan properties that let queries scale to large, skewed tables."""

import re

import pytest

from rooftally.operators.joins import lookup_join
from rooftally.plans.cleaning import clean, filter_valid_rows, with_property_key
from rooftally.plans.extraction import extract_earliest_listings
from rooftally.queries import named_queries
from rooftally.sources.tables import read_table
from tests.conftest import nothing_is_small


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        (
            "dedupe_across_sources",
            {"row_id", "source_file", "property_type", "district", "price", "area"},
        ),
        ("canonical_districts", {"row_id", "address_full"}),
        (
            "missing_rate_matrix",
            {
                "portal",
                "export_file",
                "source_file",
                "price",
                "area",
                "bedrooms",
                "bathrooms",
            },
        ),
        ("visited_urls", {"url", "save_id", "target_id", "body"}),
    ],
)
def test_scans_prune_unused_columns(spark, built, plan_of, name, columns):
    schemas = re.findall(
        r"ReadSchema: .*", plan_of(named_queries()[name](spark, built), "formatted")
    )
    assert set(re.findall(r"[<,](\w+):", "".join(schemas))) == columns


def test_pages_are_parsed_once_before_single_shuffle(spark, built, plan_of):
    plan = plan_of(extract_earliest_listings(read_table(spark, built, "detail_pages")))
    assert re.findall(r"\+- (Exchange|MapInArrow|\w*EvalPython|Window)", plan) == [
        "Exchange",
        "MapInArrow",
    ]
    assert "partial_min_by" in plan and "PushedFilters: [In(portal" in plan


def test_filters_do_not_reparse_numeric_columns(spark, built, plan_of):
    plan = plan_of(
        filter_valid_rows(with_property_key(read_table(spark, built, "raw_listings")))
    )
    assert plan.count("RLIKE(price#") == plan.count("RLIKE(area#") == 1


def test_lookup_table_above_threshold_is_not_broadcast(spark, plan_of):
    df = spark.range(100)
    lookup_df = spark.range(10).selectExpr("id", "-id AS found")
    assert "BroadcastHashJoin [id#" in plan_of(lookup_join(df, lookup_df, ["id"]))
    with nothing_is_small(spark):
        assert "SortMergeJoin [id#" in plan_of(lookup_join(df, lookup_df, ["id"]))


def test_wide_rows_are_filtered_before_shuffle(spark, built, plan_of):
    with nothing_is_small(spark):
        cleaned_df, outlier_bounds = clean(read_table(spark, built, "raw_listings"))
        pre_shuffle_plan = (
            plan_of(cleaned_df).split("FileScan")[0].rsplit("Exchange", 1)[1]
        )
    assert "<= 1000.0" in pre_shuffle_plan and "<= 5.0E11" in pre_shuffle_plan
    assert outlier_bounds.upper_bound in map(
        float, re.findall(r"<= ([0-9.E]+)", pre_shuffle_plan)
    )
