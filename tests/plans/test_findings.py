"""Test ride and app insights on small files against hand-calculated results."""

import pytest

from ledgerwind.plans.apps import reports as apps
from ledgerwind.plans.rides import reports as rides
from tests.support import collect_rows


def test_trip_insights_handle_unparsable_fields(spark, tmp_path):
    (tmp_path / "trips.csv").write_text(
        "id,start,end,from,to,city,fare,payment\n"
        "t1,2025-06-01 10:00:00,2025-06-01 10:10:00,a,b, Orvenna ,10,CASH\n"
        "t2,2025-06-01 10:00:00,2025-06-01 10:20:00,a,b,Orvenna,20,cash\n"
        "t3,2025-06-01 10:00:00,2025-06-01 10:30:00,a,b,,30,Online\n"
        "unfinished,2025-06-01 10:00:00,later,a,b,,unknown,\n"
        "no fare,2025-06-01 10:00:00,2025-06-01 10:30:00,a,b,,unknown,Cash\n"
    )
    assert collect_rows(rides.trip_file_insights(spark, str(tmp_path))) == [
        (4, 60.0, 0.5, 0.25, 15.0, 30.0, "Orvenna", 2, "t3", 30.0, pytest.approx(1.0))
    ]


def test_listing_insights_are_formatted_with_placeholders_for_missing_values(
    spark, tmp_path
):
    (tmp_path / "apps.csv").write_text(
        "App,Category,Rating,Reviews,Size,Installs,Type,Price\n"
        'Chess,,unrated,5,1M,"15,000+",free,0\n'
        'Notes,TOOLS,4.5,1200,1M,"1,000+",Paid,$2.50\n'
        "Slipped,TOOLS,19,3,1M,Free,0,All ages\n"
    )
    assert dict(
        collect_rows(
            apps.format_insights(apps.listing_file_insights(spark, str(tmp_path)))
        )
    ) == {
        "total_apps": "2",
        "total_installs": "16,000",
        "free_share_apps": "50.0%",
        "free_share_installs": "93.8%",
        "avg_rating_free": "n/a",
        "avg_rating_paid": "4.50",
        "top_category": "Unknown",
        "top_category_installs": "15,000",
        "best_paid_app": "Notes",
        "best_paid_rating": "4.50",
        "best_paid_reviews": "1,200",
        "corr_price_rating": "n/a",
    }
