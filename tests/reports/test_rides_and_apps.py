from datetime import UTC, datetime
from math import inf

import pytest

from ledgerwind.plans.apps import queries as apps
from ledgerwind.plans.rides import queries as rides
from tests.support import named_rows

NOON = datetime(2025, 6, 1, 12, tzinfo=UTC)
# Cleaning drops the last three trips.
TRIPS = named_rows(
    "trip_id pickup_time drop_time pickup_location drop_location city fare_amount payment_type",
    ("b", NOON, NOON, "Pier", "Zoo", "Orvenna", 30.0, "Cash"),
    ("a", NOON, NOON, "Pier", "", " Orvenna", 30.0, " cASH"),
    ("c", NOON, None, "Mall", "Zoo", "Orvenna", -6.0, "Cash"),
    ("d", NOON, NOON, None, None, "", 0.0, "Online"),
    ("e", NOON, None, "mall", "Dock", "Taldrith", inf, None),
    ("f", NOON, NOON, "Mall", "Dock", "Taldrith", -1.0, "Cash"),
    ("", NOON, NOON, "Mall", "Dock", "Taldrith", 50.0, "cash"),
    ("h", None, NOON, "Pier", "Dock", None, 50.0, ""),
)

# Cleaning drops the last three listings.
LISTINGS = named_rows(
    "app category app_type installs reviews rating price",
    ("Chess", "GAME", "Paid", "1,000+", "1000", "4.5", "$2.50"),
    ("Atlas", " GAME ", " pAID", "1,000+", "999", "5", "$1"),
    ("Draw", "ART", "Paid", "500+", "2000", "4.5", "€3"),
    ("Bird", "GAME", "Free", "7,500+", "many", None, "0"),
    ("Echo", "", None, "0", "1000", "0", "0"),
    ("Fake", "GAME", "Paid", "9,000+", "9000", "5.1", "$1"),
    ("Gone", "GAME", "Paid", "Free", "9000", "5", "$1"),
    ("", "GAME", "Paid", "9,000+", "9000", "5", "$1"),
)
CLEANED = {
    "Atlas": ("GAME", "Paid", 1000, 999, 5.0, 1.0),
    "Bird": ("GAME", "Free", 7500, None, None, 0.0),
    "Chess": ("GAME", "Paid", 1000, 1000, 4.5, 2.5),
    "Draw": ("ART", "Paid", 500, 2000, 4.5, None),
    "Echo": (None, None, 0, 1000, 0.0, 0.0),
}


def test_raw_report_counts_all_rows_without_cleaning(report):
    totals = (8, "8", 153.0, 0.375, 0.125, "37.5%", "12.5%")
    top_city = ("Taldrith", 3)
    top_trip = ("h", 50.0, "Pier", "Dock", None)
    assert report(rides.ride_raw_report, ride_trips=TRIPS) == [
        (*totals, *top_city, *top_trip)
    ]


def test_raw_breakdowns(report):
    rankings = {
        "city": [
            ("Taldrith", 3, 49.0),
            ("Orvenna", 2, 24.0),
            (None, 2, 50.0),
            (" Orvenna", 1, 30.0),
        ],
        "drop_location": [("Dock", 4, None), ("Zoo", 2, None), (None, 2, None)],
        "payment_type": [
            ("Cash", 3, None),
            (None, 2, None),
            *[(n, 1, None) for n in (" cASH", "Online", "cash")],
        ],
        "pickup_location": [
            ("Mall", 3, None),
            ("Pier", 3, None),
            ("mall", 1, None),
            (None, 1, None),
        ],
    }
    expected = [
        (dimension, rank, *row)
        for dimension, rows in rankings.items()
        for rank, row in enumerate(rows, 1)
    ]
    assert report(rides.ride_raw_breakdowns, ride_trips=TRIPS) == expected


def test_raw_top_fares_are_limited_to_ten_rows(report):
    top_fares = report(rides.ride_raw_top_fares, ride_trips=TRIPS * 2)
    assert [row[1] for row in top_fares] == [
        "h",
        "h",
        None,
        None,
        "a",
        "a",
        "b",
        "b",
        "d",
        "d",
    ]


def test_top_fares_of_cleaned_trips(report):
    assert report(rides.ride_top_fares, ride_trips=TRIPS) == [
        (1, "a", 30.0, "Orvenna", "Cash", "Pier", None),
        (2, "b", 30.0, "Orvenna", "Cash", "Pier", "Zoo"),
        (3, "d", 0.0, None, "Online", None, None),
        (4, "c", -6.0, "Orvenna", "Cash", "Mall", "Zoo"),
        (5, "e", None, "Taldrith", None, "mall", "Dock"),
    ]


def test_top_locations(report):
    dropoffs = [("drop", 1, "Zoo", 2), ("drop", 2, None, 2), ("drop", 3, "Dock", 1)]
    pickups = [
        ("pickup", 1, "Pier", 2),
        ("pickup", 2, "Mall", 1),
        ("pickup", 3, "mall", 1),
        ("pickup", 4, None, 1),
    ]
    assert report(rides.ride_top_locations, ride_trips=TRIPS) == dropoffs + pickups


def test_city_summary(report):
    expected = [
        ("Orvenna", 3, 54.0, 18.0),
        ("Taldrith", 1, None, None),
        (None, 1, 0.0, 0.0),
    ]
    assert report(rides.ride_city_summary, ride_trips=TRIPS) == expected


def test_payment_summary(report):
    assert report(rides.ride_payment_summary, ride_trips=TRIPS) == [
        ("Cash", 3, 0.6, 54.0, 18.0, 30.0),
        ("Online", 1, 0.2, 0.0, 0.0, 0.0),
        (None, 1, 0.2, None, None, None),
    ]


@pytest.mark.parametrize(
    ("query", "names"),
    [
        (apps.app_top_by_installs, "Bird Atlas Chess Draw Echo"),
        (apps.app_top_by_reviews, "Draw Chess Echo Atlas Bird"),
        (apps.app_top_paid_by_installs, "Atlas Chess Draw"),
        (apps.app_top_paid_by_rating, "Draw Chess"),
    ],
)
def test_app_rankings(report, query, names):
    expected = [
        (rank, name, *CLEANED[name]) for rank, name in enumerate(names.split(), 1)
    ]
    assert report(query, app_listings=LISTINGS) == expected


def test_category_summary(report):
    expected = [("GAME", 3, 9500.0, 4.75), ("ART", 1, 500.0, 4.5), (None, 1, 0.0, 0.0)]
    assert (
        report(apps.app_category_summary, ordered=True, app_listings=LISTINGS)
        == expected
    )


def test_type_summary(report):
    assert report(apps.app_type_summary, app_listings=LISTINGS) == [
        ("Free", 1, 7500.0, 0.2, 0.75, None),
        ("Paid", 3, 2500.0, 0.6, 0.25, 14 / 3),
        (None, 1, 0.0, 0.2, 0.0, 0.0),
    ]
