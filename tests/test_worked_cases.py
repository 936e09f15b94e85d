"""Small hand-checked graphs for the four jobs and their building blocks.

All ids, names and dates below are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from circlegraph import sources as src
from circlegraph.operators import graph, mutual
from circlegraph.operators import profiles as prof
from circlegraph.plans import jobs
from circlegraph.sources import (
    MalformedInputError,
    adjacency_quarantine,
    read_adjacency,
    read_adjacency_strict,
    read_profiles,
)

# Alice=0, Bob=1, Sam=2, Sara=3, Nancy=4, Clara=5, and a friendless Ivan=6.
EXAMPLE_ADJ = ["0\t1,2,3,4", "1\t0,2,5,4", "2\t0,1,3", "3\t0,2,5,4", "4\t0,1,3", "5\t1,3", "6\t"]
EXAMPLE_PROFILES = [
    "0,Alice,Adams,1 Elm St,Austin,Texas,73301,US,alice,1/15/1990",
    "1,Bob,Brown,2 Ash St,Dallas,Texas,75201,US,bob,12/31/1980",
    "2,Sam,Stone,3 Fir St,Boston,Massachusetts,02108,US,sam,06/01/1970",
    "3,Sara,Smith,4 Yew St,Miami,Florida,33101,US,sara,2/29/2000",
    "4,Nancy,Nash,5 Oak St, Apt 2,Reno,Nevada,89501,US,nancy,7/4/1985",
    "5,Clara,Clark,6 Bay St,Salem,Oregon,97301,US,clara,3/3/1960",
    "6,Ivan,Ives,7 Box St,Provo,Utah,84601,US,ivan,9/9/1999",
]


def lines(spark, rows, name="friends-00000.txt"):
    return spark.createDataFrame([(i, name, r) for i, r in enumerate(rows)], "line_id bigint, file_name string, line string")


def adj_of(spark, rows):
    return read_adjacency(lines(spark, rows))


def mutual_map(df):
    return {(r.user_a, r.user_b): list(r.mutual) for r in df.collect()}


def test_readme_example_mutual_friends(spark):
    m = mutual_map(mutual.mutual_friends(adj_of(spark, EXAMPLE_ADJ)))
    assert m == {
        (0, 1): [2, 4], (0, 2): [1, 3], (0, 3): [2, 4], (0, 4): [1, 3], (1, 2): [0], (1, 4): [0],
        (1, 5): [], (2, 3): [0], (3, 4): [0], (3, 5): [],
    }


def test_requested_pairs_only_joined_ones(spark):
    adj = adj_of(spark, EXAMPLE_ADJ)
    reqs = spark.createDataFrame([(1, "mutual", "0,1;3,1; 1 , 5;1,0;x,y;")], "request_id bigint, kind string, query string")
    got = {(r.user_a, r.user_b): list(r.mutual) for r in jobs.common_friends_result(adj, reqs).collect()}
    assert got == {(0, 1): [2, 4], (1, 5): []}


def test_top_pair_and_ties(spark):
    counts = mutual.mutual_friend_counts(adj_of(spark, EXAMPLE_ADJ))
    assert [tuple(r) for r in mutual.max_mutual_pair(counts).collect()] == [(0, 1, 2)]
    ties = {(r.user_a, r.user_b) for r in mutual.max_mutual_pairs(counts).collect()}
    assert ties == {(0, 1), (0, 2), (0, 3), (0, 4)}


def test_tie_break_is_byte_order(spark):
    rows = ["2\t3,4", "3\t2,4", "4\t2,3", "10\t11,12", "11\t10,12", "12\t10,11"]
    counts = mutual.mutual_friend_counts(adj_of(spark, rows))
    assert [tuple(r) for r in mutual.max_mutual_pair(counts).collect()] == [(10, 11, 1)]
    assert mutual.max_mutual_pairs(counts).count() == 6


def test_no_mutual_friends_gives_no_top_pair(spark):
    counts = mutual.mutual_friend_counts(adj_of(spark, ["1\t2", "2\t1"]))
    assert mutual_map(mutual.mutual_friends(adj_of(spark, ["1\t2", "2\t1"]))) == {(1, 2): []}
    assert mutual.max_mutual_pair(counts).count() == 0
    assert mutual.max_mutual_pairs(counts).count() == 0


def test_one_sided_edges_keep_whole_list(spark):
    adj = adj_of(spark, ["1\t2,3", "2\t3"])
    assert mutual_map(mutual.mutual_friends(adj)) == {(1, 2): [2, 3], (1, 3): [2, 3], (2, 3): [3]}
    assert mutual.mutual_friends(adj, reciprocal=True).count() == 0


def test_self_loop_and_repeats(spark):
    assert mutual_map(mutual.mutual_friends(adj_of(spark, ["1\t1,2", "2\t1"]))) == {(1, 1): [1, 2], (1, 2): [1]}
    rows = ["1\t2,3,4", "1\t2,3,3", "2\t1,3,4"]
    adj = adj_of(spark, rows)
    assert mutual_map(mutual.mutual_friends(adj)) == {
        (1, 2): [3], (1, 3): [2, 3], (1, 4): [2, 3, 4], (2, 3): [1, 3, 4], (2, 4): [1, 3, 4],
    }
    assert mutual_map(mutual.mutual_friends(adj, reciprocal=True)) == {(1, 2): [3]}


def test_oldest_friend_both_directions(spark):
    adj = adj_of(spark, EXAMPLE_ADJ)
    p = read_profiles(lines(spark, EXAMPLE_PROFILES, "profiles-00000.txt"))
    want = {0: 50, 1: 60, 2: 40, 3: 60, 4: 40, 5: 40}
    for direction in ("in", "out"):
        got = {r.user_id: r.max_friend_age for r in prof.max_friend_age(adj, p, direction).collect()}
        assert got == want


def test_oldest_friend_direction_differs_on_one_sided_lists(spark):
    adj = adj_of(spark, ["1\t2,3", "2\t3"])
    p = read_profiles(lines(spark, ["1,A,A,a,b,c,1,US,a,1/1/1970", "2,B,B,a,b,c,1,US,b,1/1/1980",
                                    "3,C,C,a,b,c,1,US,c,1/1/2000"]))
    got_in = {r.user_id: r.max_friend_age for r in prof.max_friend_age(adj, p, "in").collect()}
    got_out = {r.user_id: r.max_friend_age for r in prof.max_friend_age(adj, p, "out").collect()}
    assert got_in == {2: 50, 3: 50}
    assert got_out == {1: 40, 2: 20}


def test_future_birth_floors_at_zero(spark):
    adj = adj_of(spark, ["9\t1"])
    p = read_profiles(lines(spark, ["9,Fu,Ture,a,b,c,1,US,f,1/1/2030"]))
    assert [tuple(r) for r in prof.max_friend_age(adj, p, "in").collect()] == [(1, 0)]
    assert prof.profile_ages(p).first().age == -10


def test_friend_details_labels_and_missing_profile(spark):
    adj = adj_of(spark, EXAMPLE_ADJ)
    p = read_profiles(lines(spark, EXAMPLE_PROFILES))
    reqs = spark.createDataFrame([(1, "details", "0,1"), (2, "details", "1,5"), (3, "details", "1,3"),
                                  (4, "details", "0,1;1,5")], "request_id bigint, kind string, query string")
    got = {r.request_id: (r.status, r.details) for r in jobs.friend_details_result(adj, p, reqs).collect()}
    assert got == {1: ("ok", ["Nancy Nash:7/4/1985", "Sam Stone:06/01/1970"]), 2: ("ok", [])}
    missing = adj_of(spark, ["1\t2,99", "2\t1,99", "99\t1,2"])
    p2 = read_profiles(lines(spark, ["1,A,A,a,b,c,1,US,a,1/1/1970", "2,B,B,a,b,c,1,US,b,1/1/1980"]))
    r = jobs.friend_details_result(missing, p2, reqs.where("request_id = 1").withColumn("query", F.lit("1,2")))
    assert [(x.status, x.details) for x in r.collect()] == [("missing_profile", None)]


def test_namesakes_collapse_in_labels(spark):
    adj = adj_of(spark, ["1\t2,7", "2\t1,8"])
    p = read_profiles(lines(spark, ["1,A,A,a,b,c,1,US,a,1/1/1970", "2,B,B,a,b,c,1,US,b,1/1/1980",
                                    "7,Pat,Lee,a,b,c,1,US,p,1/1/1990", "8,Pat,Lee,a,b,c,1,US,q,1/1/1990"]))
    reqs = spark.createDataFrame([(1, "details", "1,2")], "request_id bigint, kind string, query string")
    got = jobs.friend_details_result(adj, p, reqs).first()
    assert got.details == ["Pat Lee:1/1/1990"]


def test_dirty_adjacency_lines(spark):
    rows = ["", "   ", "5", "5\t", "1\t2,3,", "2\t1\textra", " 3 \t 4 , 5 \r", "4\t1,,2", "x\t1", "6\t7,x8"]
    adj = {r.user_id: list(r.friends) for r in adj_of(spark, rows).collect()}
    assert adj == {1: [2, 3], 2: [1], 3: [4, 5]}
    bad = {r.line for r in adjacency_quarantine(lines(spark, rows)).collect()}
    assert bad == {"4\t1,,2", "x\t1", "6\t7,x8"}
    with pytest.raises(MalformedInputError, match="line_id=7"):
        read_adjacency_strict(lines(spark, rows))
    assert read_adjacency_strict(lines(spark, rows[:7])).count() == 3


def test_profile_fields_from_both_ends(spark):
    rows = EXAMPLE_PROFILES + ["8,Al,Roe,a,b,c,1,US,al,", "9,Bo", "#export", "10", "11,Cy,Do,4/4/1944"]
    p = {r.user_id: r for r in read_profiles(lines(spark, rows)).collect()}
    assert p[4].address == "5 Oak St, Apt 2" and p[4].city == "Reno" and p[4].dob == "7/4/1985"
    assert p[2].zipcode == "02108"
    assert p[8].dob is None
    assert p[9].first_name == "Bo" and p[9].last_name is None and p[9].dob is None
    assert p[11].dob == "4/4/1944" and p[11].address is None
    assert 10 not in p


def test_first_and_last_profile(spark):
    p = read_profiles(lines(spark, ["1,A,A,a,b,c,1,US,a,1/1/1980", "1,A,A,a,b,c,1,US,a,1/1/1990"]))
    assert prof.first_profiles(p).first().dob == "1/1/1980"
    assert prof.current_profiles(p).first().dob == "1/1/1990"


def test_symmetrized_graph_and_degrees(spark):
    adj = adj_of(spark, ["1\t2,3,3,1", "2\t3", "2\t4"])
    sym = {r.user_id: (list(r.friends), r.degree) for r in graph.symmetrized_adjacency(graph.undirected_edges(adj)).collect()}
    assert sym == {1: ([2, 3], 2), 2: ([1, 3, 4], 3), 3: ([1, 2], 2), 4: ([2], 1)}
    stats = {r.user_id: tuple(r)[1:] for r in graph.degree_stats(adj).collect()}
    assert stats[1] == (1, 2, 0, 2) and stats[2] == (2, 2, 1, 3) and stats[4] == (0, 0, 1, 1)


def test_profile_lines_without_a_user_id_are_quarantined(spark):
    lines = ["7,Ann,Lee", "  ", "x7,Ann,Lee", "8", ",Ann", "99999999999999999999,Ann"]
    df = spark.createDataFrame([(i, "people.txt", line) for i, line in enumerate(lines)], "line_id long, file_name string, line string")
    bad = src.profile_quarantine(df).orderBy("line_id").collect()
    assert [r.line_id for r in bad] == [2, 3, 4, 5] and all(r.reason for r in bad)
    assert [r.user_id for r in src.read_profiles(df).collect()] == [7]
