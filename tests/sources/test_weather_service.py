"""Tests for the HTTP client using a stub session. The URL, API key and all responses are fake."""

import json
from contextlib import nullcontext
from itertools import pairwise
from types import SimpleNamespace

import pytest
import requests

from ledgerwind.sources.weather_service import HttpService, build_weather_requests
from ledgerwind.values import create_dataframe

API_KEY = "made-up-key"


def echo_service(**options):
    def get(url, params, timeout):
        if params.get("q") == "Silent":
            raise requests.Timeout(f"{url}?{params}")
        return SimpleNamespace(
            status_code=200, text=json.dumps({**params, "timeout": timeout})
        )

    session = SimpleNamespace(get=get)
    return HttpService(
        "https://weather.invalid",
        API_KEY,
        open_session=lambda: nullcontext(session),
        **options,
    )


@pytest.mark.parametrize(
    ("lookup_by", "parameters"),
    [
        ("name", {"q": "Orvenna", "units": "metric"}),
        ("id", {"id": 2**60 + 1}),
        ("coord", {"lat": 1.5, "lon": -2.5, "units": "metric"}),
    ],
)
def test_deduplicates_requests_and_redacts_api_key(spark, lookup_by, parameters):
    schema = "city string, city_id bigint, latitude double, longitude double"
    locations_df = create_dataframe(
        spark, [("Orvenna", 2**60 + 1, 1.5, -2.5)] * 2, schema
    )
    service = echo_service(timeout_seconds=3)
    [response] = service(build_weather_requests(locations_df, lookup_by)).collect()
    assert json.loads(response.body) == {**parameters, "appid": "***", "timeout": 3}
    assert API_KEY not in repr(service)


def test_rate_limits_requests_and_keeps_timed_out_rows(spark):
    locations_df = create_dataframe(
        spark, [("A",), ("B",), ("C",), ("Silent",)], "city string"
    )
    responses = echo_service(calls_per_second=10)(
        build_weather_requests(locations_df, "name")
    ).collect()
    assert {r.city: r.http_status for r in responses} == {
        "A": 200,
        "B": 200,
        "C": 200,
        "Silent": None,
    }
    assert len({r.response_id for r in responses}) == 4
    fetch_times = sorted(r.fetched_at for r in responses)
    assert all(
        (later - earlier).total_seconds() > 0.08
        for earlier, later in pairwise(fetch_times)
    )


def test_missing_lookup_columns_raise_error(spark):
    with pytest.raises(ValueError, match="latitude, longitude"):
        build_weather_requests(
            create_dataframe(spark, [("A",)], "city string"), "coord"
        )
