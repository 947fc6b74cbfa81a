"""County analysis jobs: read CSV inputs and write the tables for scatter plots, maps and trend lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimyard.operators import counties
from claimyard.sources.delimited import CSV
from claimyard.sources.store import AtomicOutput, Store
from claimyard.sources.warehouse import SCHEMAS

GEOCODED_SCHEMA = "state string, county string, fips string, lat double, lon double, maskdays int, days int, maskcoverage double"


def geocode_incrementally(
    mandates: DataFrame, gazetteer: DataFrame, store_dir: str
) -> DataFrame:
    """Geocode the mandates into ``store_dir`` and return the stored result. Only new places are looked up.

    Each run appends the newly resolved ``points`` and publishes the CSV datasets ``counties`` and ``unresolved``.
    """
    store = Store(mandates.sparkSession, store_dir)
    points = new_points = counties.get_best_points(gazetteer)
    with store.next() as output:
        if store.paths("points"):
            new_points = points.join(store.appended("points"), "place", "left_anti")
            points = store.appended("points").unionByName(new_points)
        output.add(
            "points",
            new_points.join(
                mandates.select(counties.place().alias("place")), "place", "left_semi"
            ),
        )
        geocoded = counties.join_coordinates(mandates, points)
        output.add("counties", geocoded, CSV.write)
        output.add(
            "unresolved",
            geocoded.filter("lat IS NULL OR lon IS NULL").select("state", "county"),
            CSV.write,
        )
    return CSV.read(output.spark, output.path("counties"), GEOCODED_SCHEMA)


def analyze_mask_trend(
    votes: DataFrame, geocoded: DataFrame, output_dir: str
) -> AtomicOutput:
    """Publish the party ``margins`` and the fitted trend ``lines``.

    Also writes ``scatter``, ``mask_days_layer`` and ``margin_layers`` as CSV for plotting.
    """
    with Store(votes.sparkSession, output_dir).next() as output:
        output.add("mask_days_layer", counties.mask_days_layer(geocoded), CSV.write)
        margins = output.save(
            "margins",
            counties.compute_party_margins(
                counties.compute_vote_shares(votes), geocoded
            ),
        )
        output.add(
            "lines", counties.fit_trend_lines(counties.build_scatter_points(margins))
        )
        output.add("scatter", margins, CSV.write)
        output.add("margin_layers", counties.margin_layers(margins), CSV.write)
    return output


def analyze_csv_files(
    spark: SparkSession,
    votes_csv: str,
    mandates_csv: str,
    gazetteer: DataFrame,
    output_dir: str,
) -> AtomicOutput:
    """Run the analysis on CSV files with header rows, storing the geocoded mandates in ``<output_dir>/geocoded``."""
    mandates = CSV.read(spark, mandates_csv, SCHEMAS["county_mandates"])
    votes = CSV.read(spark, votes_csv, SCHEMAS["county_votes"])
    return analyze_mask_trend(
        votes,
        geocode_incrementally(mandates, gazetteer, f"{output_dir}/geocoded"),
        output_dir,
    )
