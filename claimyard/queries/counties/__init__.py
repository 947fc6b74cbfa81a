"""Queries for the county-level study of mask mandates and vote margins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimyard.operators import counties
from claimyard.plans.counties import geocode_incrementally, analyze_mask_trend
from claimyard.session import materialize, new_scratch_path
from claimyard.sources.warehouse import Warehouse


def _geocode_mandates(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    return counties.geocode_mandates(
        warehouse.table("county_mandates"), warehouse.lists.entries("gazetteer")
    )


def geocode_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add coordinates and five-digit FIPS codes to the mandate records and read them back from the output CSV."""
    warehouse = Warehouse(spark, data_dir)
    mandates = warehouse.table("county_mandates")
    gazetteer = warehouse.lists.entries("gazetteer")
    return geocode_incrementally(
        mandates, gazetteer, new_scratch_path(spark, "geocoded")
    )


def county_vote_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each party's vote share per county and election."""
    return counties.compute_vote_shares(
        Warehouse(spark, data_dir).table("county_votes")
    )


def county_party_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's two-party margin joined with its mask coverage and location."""
    return counties.compute_party_margins(
        county_vote_shares(spark, data_dir), _geocode_mandates(spark, data_dir)
    )


def county_mask_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of mask coverage on vote margin, across all counties and per election."""
    votes = Warehouse(spark, data_dir).table("county_votes")
    return analyze_mask_trend(
        votes, geocode_counties(spark, data_dir), new_scratch_path(spark, "mask-trend")
    ).read("lines")


def state_mask_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of mask coverage on vote margin for each state and election."""
    return counties.fit_linear_regressions(
        counties.build_scatter_points(county_party_margins(spark, data_dir)),
        ["state", "year"],
    )


def score_county_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's mask coverage residual against the regression line for its election."""
    return counties.compute_residuals(
        materialize(
            counties.build_scatter_points(county_party_margins(spark, data_dir)),
            "points",
        )
    )


def mask_days_heat_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted points for a heatmap of days under mask mandates."""
    return counties.mask_days_layer(_geocode_mandates(spark, data_dir))


def margin_heat_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted points for two heatmap layers, one for the counties leaning toward each party."""
    return counties.margin_layers(
        materialize(county_party_margins(spark, data_dir), "margins")
    )
