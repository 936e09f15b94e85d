"""Verdicts on hosts that no site rule covers. All addresses are made up for the tests."""

from circlegraph.llm import url_filter


def verdicts(spark, hosts, **options):
    pages = spark.createDataFrame([(i, f"https://{h}") for i, h in enumerate(hosts)], "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages, **options).collect()}
    return [got[i] for i in range(len(hosts))]


def test_only_whole_host_parts_block(spark):
    blocked = ["ads.example.org", "bets.example.org/a/b", "ads-track.example.org", "cheap-pills.org:8080/x", "mycasino.example.org", "ADS.example.org"]
    allowed = ["downloads-eu.example.org", "uploads-1.example.org", "alphabets.org", "example.org/ads/bets", "specialist.org", "pornic.example.org"]
    assert verdicts(spark, blocked) == ["block"] * len(blocked)
    assert verdicts(spark, allowed) == ["allow"] * len(allowed)


def test_the_list_of_host_parts_can_be_replaced(spark):
    assert verdicts(spark, ["ads.example.org", "old-shop.example.org"], blocked=("shop",)) == ["allow", "block"]
    assert verdicts(spark, ["ads.example.org"], blocked=()) == ["allow"]
