"""Published lists of unique devices and articles with thresholds that the small tables reach."""

import os

import pytest

from pagelens.operators import publish
from pagelens.plans import requests
from tests.oracle import diff, duck_connection

CASES = [(requests.unique_devices_serving, requests.UNIQUES_SERVING_SQL), (requests.unique_devices_serving_monthly, requests.UNIQUES_SERVING_MONTHLY_SQL),
         (requests.unique_devices_cube, requests.UNIQUES_CUBE_SQL)]


@pytest.mark.parametrize("job,statement", CASES, ids=[job.__name__ for job, _ in CASES])
def test_devices_above_a_low_minimum(spark, data_dir, job, statement):
    base = os.path.join(data_dir, "sf0.01")
    found = job(spark, base, 2)
    assert found.count() > 0 and diff(found, duck_connection(base), statement.replace("= 1000", "= 2").replace("> 1000", "> 2")) is None


def test_articles_by_country_above_a_low_minimum(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    found = requests.top_articles_by_country_daily(spark, base, n=20, min_actors=1)
    statement = requests.TOP_ARTICLES_BY_COUNTRY_SQL.replace("actors > 1000", "actors > 1").replace("<= 1000", "<= 20")
    assert found.count() > 0 and diff(found, duck_connection(base), statement) is None


def test_articles_by_country_count_odd_requests(spark):
    """Null fields tell actors apart, and repeated requests add views but no actors. All requests are made up for the test."""
    def request(access, title, ip, agent="browser", host="en.example.org", country="FR"):
        return (2026, 2, 1, True, "user", access, {"project": "en.example", "page_title": title}, {"country_code": country}, ip, agent, None, host)

    rows = [request("desktop", "A", "1"), request("desktop", "A", "1"), request("desktop", "A", "1", host="EN.example.org"), request("desktop", "A", None),
            request("mobile web", "A", "1"), request("mobile web", "A", ""), request(None, "A", None, None), request(None, "B", None), request(None, "B", "", host=None),
            request("desktop", "C", "1"), request("mobile web", "C", "1"), request("desktop", "A", "1", country=None), request("desktop", "A", "2", country="XX")]
    table = spark.createDataFrame(rows, "year int, month int, day int, is_pageview boolean, agent_type string, access_method string, pageview_info map<string,string>, "
                                        "geocoded_data map<string,string>, ip string, user_agent string, accept_language string, uri_host string")
    countries = spark.createDataFrame([("XX", True), ("FR", False)], "country_code string, is_protected boolean")
    found = publish.top_articles_by_country(table, countries, min_actors=1, round_to=1)
    assert sorted((r.access or "", r.article, r.views_ceil, r["rank"]) for r in found.collect()) == [
        ("", "B", 2, 1), ("all-access", "A", 7, 1), ("all-access", "B", 2, 2), ("desktop", "A", 4, 1), ("mobile web", "A", 2, 1)]
