"""Example tests for the county study queries. All counties and votes are synthetic."""

from __future__ import annotations

VOTE_COLUMNS = (
    "year",
    "state_po",
    "county_name",
    "county_fips",
    "party",
    "candidatevotes",
    "totalvotes",
)
MANDATE_COLUMNS = (
    "state",
    "county",
    "statefips",
    "countyfips",
    "maskdays",
    "days",
    "maskcoverage",
)
PLACE_COLUMNS = ("entry_id", "term", "lat", "lon")

TABLES = {
    "county_votes": [
        dict(zip(VOTE_COLUMNS, row))
        for row in [
            (2020, "ZZ", "Ash", 1001.0, "DEMOCRAT", 50, 60),
            (2020, "ZZ", "ASH", 1001.9, "DEMOCRAT", 25, 40),
            (2020, "ZZ", "Ash", 1001.0, "REPUBLICAN", 25, 100),
            (2020, "ZZ", "Elm", 1002.0, "DEMOCRAT", 5, 10),
            (2020, "ZZ", "Elm", 1002.0, "REPUBLICAN", 5, 10),
            (2020, "ZZ", "Oak", 1003.0, "DEMOCRAT", 1, 4),
            (2020, "ZZ", "Oak", 1003.0, "REPUBLICAN", 3, 4),
            (2016, "ZZ", "Oak", 1003.0, "DEMOCRAT", 0, 0),
            (2016, "ZZ", "Oak", 1003.0, "REPUBLICAN", None, 4),
            (2012, "ZZ", "Oak", 1003.0, "DEMOCRAT", 1, 4),
            (2020, "ZZ", "Oak", 1003.0, "OTHER", 1, 4),
        ]
    ],
    "county_mandates": [
        dict(zip(MANDATE_COLUMNS, row))
        for row in [
            ("ZZ", " ash", 1, 1, 80, 100, 0.8),
            ("ZZ", "Elm", 1, 2, 90, 150, 0.6),
            ("ZZ", "Oak", 1, 3, 20, 200, 0.1),
            (None, "Oak", None, 3, 1, 1, 1.0),
        ]
    ],
    "lookup_lists": [
        {"list_name": "gazetteer", **dict(zip(PLACE_COLUMNS, row))}
        for row in [
            (2, "Ash, ZZ", 9.0, 9.0),
            (1, "ASH, ZZ", 1.0, 2.0),
            (3, "Oak, ZZ", 3.0, 4.0),
        ]
    ],
}


def test_geocode_counties(expect):
    expect(
        "geocode_counties",
        [
            ("ZZ", " ASH", "01001", 1.0, 2.0, 80, 100, 0.8),
            ("ZZ", "ELM", "01002", None, None, 90, 150, 0.6),
            ("ZZ", "OAK", "01003", 3.0, 4.0, 20, 200, 0.1),
            (None, "OAK", None, None, None, 1, 1, 1.0),
        ],
    )


def test_county_vote_shares(expect):
    expect(
        "county_vote_shares",
        [
            (2020, "ZZ", "01001", "DEMOCRAT", "ASH", 75, 100, 0.75),
            (2020, "ZZ", "01001", "REPUBLICAN", "Ash", 25, 100, 0.25),
            (2020, "ZZ", "01002", "DEMOCRAT", "Elm", 5, 10, 0.5),
            (2020, "ZZ", "01002", "REPUBLICAN", "Elm", 5, 10, 0.5),
            (2020, "ZZ", "01003", "DEMOCRAT", "Oak", 1, 4, 0.25),
            (2020, "ZZ", "01003", "REPUBLICAN", "Oak", 3, 4, 0.75),
            (2016, "ZZ", "01003", "DEMOCRAT", "Oak", 0, 0, None),
        ],
    )


def test_county_party_margins(expect):
    expect(
        "county_party_margins",
        [
            (2020, "ZZ", "01001", "ASH", 0.75, 0.25, 0.5, "dem", 0.8, 1.0, 2.0),
            (2020, "ZZ", "01002", "Elm", 0.5, 0.5, 0.0, "dem", 0.6, None, None),
            (2020, "ZZ", "01003", "Oak", 0.25, 0.75, -0.5, "rep", 0.1, 3.0, 4.0),
        ],
    )


def test_score_county_residuals(expect):
    # The least-squares fit to the three points is y = 50 + 0.7x.
    expect(
        "score_county_residuals",
        [
            (2020, "ZZ", "01001", 50.0, 80.0, 85.0, -5.0),
            (2020, "ZZ", "01002", 0.0, 60.0, 50.0, 10.0),
            (2020, "ZZ", "01003", -50.0, 10.0, 15.0, -5.0),
        ],
    )


def test_mask_days_heat_layer(expect):
    points = [
        ("ZZ", "01001", 1.0, 2.0, 80.0, 80.0, 1.0),
        ("ZZ", "01003", 3.0, 4.0, 20.0, 80.0, 0.25),
    ]
    expect("mask_days_heat_layer", points)


def test_margin_heat_layers(expect):
    expect(
        "margin_heat_layers",
        [
            ("dem", 2020, "ZZ", "01001", 1.0, 2.0, 50.0, 50.0, 1.0),
            ("rep", 2020, "ZZ", "01003", 3.0, 4.0, 50.0, 200.0, 0.25),
        ],
    )
