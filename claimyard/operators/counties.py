"""County-level analysis of how time under mask mandates relates to the vote margin."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimyard.functions.codes import county_fips, zero_pad
from claimyard.functions.text import strip
from claimyard.operators.joins import reindex_by_labels, lookup
from claimyard.operators.ranking import keep_first

COUNTY_KEY = ("state", "fips")
ELECTION_YEARS = (2016, 2020)

# Far more counties lean Republican, so that layer's intensity is scaled down to keep the two maps comparable.
LAYER_SCALES = {"dem": 1, "rep": 4}


def geocode_mandates(mandates: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add the five-digit FIPS code and the gazetteer's best coordinates for 'County, ST', if any, to mandate records."""
    return join_coordinates(mandates, get_best_points(gazetteer))


def get_best_points(gazetteer: DataFrame) -> DataFrame:
    """Return (place, lat, lon) of the gazetteer entry with the lowest ``entry_id`` for each place."""
    candidates_df = gazetteer.select(
        F.lower("term").alias("place"), "entry_id", "lat", "lon"
    )
    return keep_first(candidates_df, ["place"], "entry_id").drop("entry_id")


def join_coordinates(mandates: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Left join mandate records to their coordinates on ``place`` and add the five-digit FIPS code."""
    joined_df = lookup(mandates.withColumn("place", place()), coordinates, ["place"])
    return joined_df.select(
        "state",
        F.upper("county").alias("county"),
        county_fips(F.col("statefips"), F.col("countyfips")).alias("fips"),
        *("lat", "lon", "maskdays", "days", "maskcoverage"),
    )


def place() -> Column:
    """Build a mandate record's gazetteer join key: 'county, state' in lower case."""
    return F.lower(F.concat(strip(F.col("county")), F.lit(", "), strip(F.col("state"))))


def compute_vote_shares(
    votes: DataFrame, first_year: int = ELECTION_YEARS[0]
) -> DataFrame:
    """Aggregate precinct returns into each party's vote share per county and election, dropping incomplete rows."""
    complete_df = votes.dropna(
        subset=[name for name in votes.columns if name != "precinct"]
    )
    fips_code = F.col("county_fips").try_cast("bigint")
    county_totals = (
        complete_df.filter((F.col("year") >= first_year) & (F.col("party") != "OTHER"))
        .groupBy(
            "year", F.col("state_po").alias("state"), fips_code.alias("fips"), "party"
        )
        .agg(
            F.min("county_name").alias("county"),
            F.sum("candidatevotes").alias("votes"),
            F.sum("totalvotes").alias("totvotes"),
        )
    )
    return county_totals.withColumns(
        {
            "fips": zero_pad(F.col("fips"), 5),
            "voteperc": F.try_divide("votes", "totvotes"),
        }
    )


def compute_party_margins(shares: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Compute the Democratic minus Republican vote share per county and election, joined to the mandate records."""
    is_dem = F.col("party") == "DEMOCRAT"
    is_rep = F.col("party") == "REPUBLICAN"
    margins_df = (
        shares.filter(is_dem | is_rep)
        .groupBy("year", *COUNTY_KEY)
        .agg(
            F.max(F.when(is_dem, F.col("county"))).alias("county"),
            F.max(F.when(is_dem, F.col("voteperc"))).alias("dem_share"),
            F.max(F.when(is_rep, F.col("voteperc"))).alias("rep_share"),
        )
        .withColumn("margin", F.col("dem_share") - F.col("rep_share"))
        .filter("margin IS NOT NULL")
        .withColumn("side", F.when(F.col("margin") >= 0, "dem").otherwise("rep"))
    )
    return margins_df.join(geocoded.drop("county"), list(COUNTY_KEY)).select(
        *margins_df.columns, "maskcoverage", "lat", "lon"
    )


def build_scatter_points(margins: DataFrame) -> DataFrame:
    """Return margin and mask coverage as percentages for the counties with known coverage."""
    return margins.dropna(subset="maskcoverage").selectExpr(
        "year",
        *COUNTY_KEY,
        "100 * margin AS margin_pct",
        "100 * maskcoverage AS coverage_pct",
    )


def fit_linear_regressions(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit a least-squares line of coverage on margin per group; null with fewer than two distinct margins."""
    x, y = F.col("margin_pct"), F.col("coverage_pct")
    x_varies = F.min(x) < F.max(x)
    y_is_constant = F.min(y) == F.max(y)
    return points.groupBy(*keys).agg(
        F.count(x).alias("points"),
        F.when(x_varies & y_is_constant, 0.0)
        .when(x_varies, F.regr_slope(y, x))
        .alias("slope"),
        F.when(x_varies, F.regr_intercept(y, x)).alias("intercept"),
    )


def fit_trend_lines(
    points: DataFrame, election_years: Sequence[int] = ELECTION_YEARS
) -> DataFrame:
    """Fit one trend line over 'all' points and one per election year. Scopes with no points still get a row."""
    scoped_df = points.withColumn(
        "scope", F.explode(F.array(F.lit("all"), F.col("year").cast("string")))
    )
    return reindex_by_labels(
        "scope",
        ["all", *map(str, election_years)],
        fit_linear_regressions(scoped_df, ["scope"]),
    ).fillna({"points": 0})


def compute_residuals(
    points: DataFrame, election_years: Sequence[int] = ELECTION_YEARS
) -> DataFrame:
    """Compute each county's predicted coverage and residual from the regression for its election year."""
    points = points.filter(F.col("year").isin(*election_years))
    predicted = F.col("intercept") + F.col("slope") * F.col("margin_pct")
    return lookup(points, fit_linear_regressions(points, ["year"]), ["year"]).select(
        *points.columns,
        predicted.alias("predicted_pct"),
        (F.col("coverage_pct") - predicted).alias("residual"),
    )


def with_intensity(weighted_df: DataFrame, scale: float = 1) -> DataFrame:
    """Add heat map columns: ``max_intensity`` (maximum ``weight`` times ``scale``) and ``intensity`` relative to it."""
    with_max_df = weighted_df.withColumn(
        "max_intensity", weighted_df.agg(F.max("weight") * scale).scalar()
    )
    return with_max_df.withColumn("intensity", F.try_divide("weight", "max_intensity"))


def mask_days_layer(geocoded: DataFrame) -> DataFrame:
    """Build a heat map layer of geocoded counties, weighted by days under a mandate."""
    valid_df = geocoded.filter(
        "lat IS NOT NULL AND lon IS NOT NULL AND maskdays IS NOT NULL"
    )
    return with_intensity(
        valid_df.selectExpr(*COUNTY_KEY, "lat", "lon", "double(maskdays) AS weight")
    )


def margin_layers(margins: DataFrame) -> DataFrame:
    """Build a heat map ``layer`` per party of the geocoded counties it leads in, weighted by margin in percent."""
    weighted_df = margins.filter(
        "lat IS NOT NULL AND lon IS NOT NULL AND margin != 0"
    ).selectExpr(
        "side AS layer",
        "year",
        *COUNTY_KEY,
        "lat",
        "lon",
        "100 * abs(margin) AS weight",
    )
    dem_df, rep_df = (
        with_intensity(weighted_df.filter(F.col("layer") == party), scale)
        for party, scale in LAYER_SCALES.items()
    )
    return dem_df.unionByName(rep_df)
