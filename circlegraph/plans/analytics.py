"""Ready-to-run analytics over a folder of input tables.

Each function takes a session and the folder holding the input tables
(``adjacency_lines``, ``profile_lines``, ``pair_requests``,
``friend_events``, ``profile_changes``, ``suggestion_outcomes``) and returns
the result as a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circlegraph import sources as src
from circlegraph.operators import embeddings as emb
from circlegraph.operators import friendship_events as fe
from circlegraph.operators import graph, mutual
from circlegraph.operators import iterative as it
from circlegraph.operators import neighbourhood as nbh
from circlegraph.operators import profile_changes as pc
from circlegraph.operators import profiles as prof
from circlegraph.operators import similarity as sim
from circlegraph.operators import suggestion_history as history
from circlegraph.operators import suggestions as sugg
from circlegraph.operators import triangles as tri
from circlegraph.operators.distances import distance_distribution as estimate_distances
from circlegraph.operators.friend_circles import friend_circles as find_circles
from circlegraph.operators.friend_news import friend_news
from circlegraph.plans import jobs, quality, stored_tables
from circlegraph.session import scratch_path

# ---------------------------------------------------------------- parsing


def read_adjacency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed friend lists, one row per well-formed line with friends."""
    return src.adjacency_table(spark, base_dir)


def adjacency_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adjacency lines rejected as malformed, with the reason."""
    return src.adjacency_quarantine(src.load_table(spark, base_dir, "adjacency_lines"))


def read_adjacency_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed friend lists; fails on the first malformed line."""
    return src.read_adjacency_strict(src.load_table(spark, base_dir, "adjacency_lines"))


def read_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed profiles, one row per well-formed user-data line."""
    return src.profiles_table(spark, base_dir)


def profile_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """User-data lines rejected as malformed, with the reason."""
    return src.profile_quarantine(src.load_table(spark, base_dir, "profile_lines"))


def read_mixed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both line tables read as one mixed directory, each line classified."""
    lines = src.mixed_lines(
        src.load_table(spark, base_dir, "adjacency_lines"),
        src.load_table(spark, base_dir, "profile_lines"),
    )
    return src.read_mixed(lines)


def parse_pair_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, ordered user pairs from the request strings."""
    return src.requests_table(spark, base_dir)


# ---------------------------------------------------------------- profiles


def current_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One profile per user, the last line in file order winning."""
    return prof.current_profiles(src.profiles_table(spark, base_dir))


def profile_ages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Birth year and age (as of 2020) of every parsed profile line."""
    return prof.profile_ages(src.profiles_table(spark, base_dir))


def friend_birthday_reminders(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every user, the friends whose birthday falls in the week from 2020-12-26."""
    return prof.birthday_reminders(_g(spark, base_dir), src.profiles_table(spark, base_dir), "2020-12-26")


def duplicate_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of accounts that probably belong to one person, with their shared friends."""
    return prof.duplicate_accounts(_g(spark, base_dir), src.profiles_table(spark, base_dir))


def namesake_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name-and-birth-date labels shared by several users."""
    return prof.namesake_labels(src.profiles_table(spark, base_dir))


def duplicate_profile_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids on several profile lines and whether the copies disagree."""
    return prof.duplicate_profile_ids(src.profiles_table(spark, base_dir))


def missing_profile_friends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids in the friend lists that have no profile line."""
    return prof.missing_profile_friends(
        src.adjacency_table(spark, base_dir), src.profiles_table(spark, base_dir)
    )


# ---------------------------------------------------------------- edges and G


def edge_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per listed friend with its undirected pair key."""
    return graph.edge_list(src.adjacency_table(spark, base_dir))


def friend_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every edge-list row with the friend's name-and-birth-date label."""
    return prof.friend_labels(
        graph.edge_list(src.adjacency_table(spark, base_dir)), src.profiles_table(spark, base_dir)
    )


def symmetrized_adjacency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean undirected friend lists, one per vertex."""
    return graph.symmetrized_adjacency(graph.undirected_edges(src.adjacency_table(spark, base_dir)))


def degree_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line count, out-, in- and undirected degree per id."""
    return graph.degree_stats(src.adjacency_table(spark, base_dir))


def degree_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many users have each undirected degree."""
    return graph.degree_histogram(graph.undirected_edges(src.adjacency_table(spark, base_dir)))


def one_sided_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Friendships listed by only one side."""
    return graph.one_sided_edges(src.adjacency_table(spark, base_dir))


def ego_subgraph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings among the users named in any pair request."""
    req = src.requests_table(spark, base_dir)
    chosen = req.select(F.col("user_a").alias("user_id")).unionByName(
        req.select(F.col("user_b").alias("user_id"))
    )
    return graph.ego_subgraph(src.adjacency_table(spark, base_dir), chosen)


# ---------------------------------------------------------------- mutual friends


def mutual_friends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mutual friends of every joined pair."""
    return mutual.mutual_friends(src.adjacency_table(spark, base_dir))


def mutual_friend_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of mutual friends of every joined pair, zero included."""
    return mutual.mutual_friend_counts(src.adjacency_table(spark, base_dir))


def mutual_friends_reciprocal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mutual friends of pairs of different users who list each other."""
    return mutual.mutual_friends(src.adjacency_table(spark, base_dir), reciprocal=True)


def max_mutual_pair_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every joined pair reaching the largest mutual-friend count."""
    return mutual.max_mutual_pairs(mutual.leading_mutual_counts(src.adjacency_table(spark, base_dir)))


def top_k_mutual_pairs(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The k joined pairs with most mutual friends."""
    return mutual.top_mutual_pairs(mutual.leading_mutual_counts(src.adjacency_table(spark, base_dir), k), k)


def best_friend_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, the partner sharing most mutual friends."""
    return mutual.best_friend_per_user(mutual.mutual_friend_counts(src.adjacency_table(spark, base_dir)))


# ---------------------------------------------------------------- ages


def max_friend_age_out(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age of the oldest person on each user's own list."""
    return prof.max_friend_age(
        src.adjacency_table(spark, base_dir), src.profiles_table(spark, base_dir), direction="out"
    )


def oldest_friend_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which lister of each user is oldest, with age and label."""
    return prof.oldest_friend_details(
        src.adjacency_table(spark, base_dir), src.profiles_table(spark, base_dir)
    )


def friend_age_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age profile of each user's undirected friend circle."""
    return prof.friend_age_stats(
        graph.undirected_edges(src.adjacency_table(spark, base_dir)), src.profiles_table(spark, base_dir)
    )


def age_gap_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age differences between friends in five-year buckets."""
    return prof.age_gap_histogram(
        graph.undirected_edges(src.adjacency_table(spark, base_dir)), src.profiles_table(spark, base_dir)
    )


def cross_country_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Friendship counts between each pair of countries."""
    return prof.cross_country_edges(
        graph.undirected_edges(src.adjacency_table(spark, base_dir)), src.profiles_table(spark, base_dir)
    )


def friends_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state: users, mean friend count and friendships inside the state."""
    return prof.friends_by_state(
        graph.undirected_edges(src.adjacency_table(spark, base_dir)), src.profiles_table(spark, base_dir)
    )


# ---------------------------------------------------------------- triangles and scores


def _g(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.undirected_edges(src.adjacency_table(spark, base_dir))


def triangles_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of triangles each user belongs to."""
    return tri.triangles_per_user(_g(spark, base_dir))


def friend_circles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user's friends, split into circles of people who know each other."""
    return find_circles(_g(spark, base_dir))


def distance_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated share of all pairs of users within one to ten hops."""
    return estimate_distances(_g(spark, base_dir))


def global_triangle_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vertices, edges and triangles of the undirected graph."""
    return tri.global_triangle_count(_g(spark, base_dir))


def approx_triangle_count(spark: SparkSession, base_dir: str, samples: int = 300_000, seed: int = 7) -> DataFrame:
    """Triangle count estimated from a sample of edges."""
    return tri.sampled_triangle_count(_g(spark, base_dir), samples, seed)


def clustering_coefficient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Local clustering coefficient of users with two or more friends."""
    return tri.clustering_coefficient(_g(spark, base_dir))


def jaccard_friend_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbourhood overlap of every pair of friends."""
    return tri.jaccard_friend_pairs(_g(spark, base_dir))


def adamic_adar_friend_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adamic-Adar tie strength of every pair of friends."""
    return tri.adamic_adar_friend_pairs(_g(spark, base_dir))


# ---------------------------------------------------------------- neighbourhoods


def friend_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user the ten non-friends sharing the most friends."""
    return nbh.friend_suggestions(_g(spark, base_dir), 10)


def two_hop_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact friends and friends-of-friends counts per user."""
    return nbh.two_hop_reach(_g(spark, base_dir))


def approx_two_hop_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Friends-of-friends counts estimated with HyperLogLog sketches."""
    return nbh.approx_two_hop_reach(_g(spark, base_dir))


def approx_degree_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of the undirected degree distribution."""
    qs = [0.5, 0.9, 0.99, 0.999]
    deg = graph.vertex_degrees(_g(spark, base_dir))
    est = deg.agg(F.percentile_approx("degree", qs, 10000).alias("d"))
    return est.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"),
                                             F.col("d").alias("degree"))).alias("z")).select(
        F.col("z.quantile").alias("quantile"), F.col("z.degree").cast("bigint").alias("degree")
    )


def approx_similar_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of users with highly similar friend sets, via MinHash LSH."""
    return sim.similar_user_pairs(_g(spark, base_dir))


# ---------------------------------------------------------------- iterative


def connected_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected components, labelled by their smallest user id."""
    return it.connected_components(_g(spark, base_dir))


def pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank over the directed friend lists."""
    return it.pagerank(src.adjacency_table(spark, base_dir))


def k_core(spark: SparkSession, base_dir: str) -> DataFrame:
    """Core number of every user."""
    return it.k_core(_g(spark, base_dir))


def label_propagation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Communities after ten rounds of synchronous label propagation."""
    return it.label_propagation(_g(spark, base_dir), 10)


def degrees_of_separation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hops from the best-connected user to everyone reachable."""
    return it.degrees_of_separation(_g(spark, base_dir))


def pair_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hop distance (up to six) of every requested pair."""
    pairs = src.requests_table(spark, base_dir).select("user_a", "user_b")
    return it.pair_distance(_g(spark, base_dir), pairs, 6)


def friend_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 32-dimensional vector per user from random-projection propagation."""
    return emb.friend_embeddings(_g(spark, base_dir))


# ---------------------------------------------------------------- requests and jobs


def pair_request_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome of every piece of every pair request."""
    return quality.pair_request_outcomes(src.adjacency_table(spark, base_dir),
                                         src.load_table(spark, base_dir, "pair_requests"))


def graph_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row quality summary of the adjacency and user-data text."""
    return quality.graph_quality_report(spark, src.load_table(spark, base_dir, "adjacency_lines"),
                                        src.load_table(spark, base_dir, "profile_lines"))


def common_friends_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mutual friends of each joined pair of each mutual-friends request."""
    return jobs.common_friends_result(src.adjacency_table(spark, base_dir),
                                      src.load_table(spark, base_dir, "pair_requests"))


def max_common_friends_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The friend pair with the most mutual friends."""
    return jobs.max_common_friends_result(src.adjacency_table(spark, base_dir))


def friend_details_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels of the mutual friends of each details request."""
    return jobs.friend_details_result(src.adjacency_table(spark, base_dir), src.profiles_table(spark, base_dir),
                                      src.load_table(spark, base_dir, "pair_requests"))


def mutual_friend_details_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels of the actual mutual friends of each details request, one per person."""
    reqs = src.requests_table(spark, base_dir).where(F.col("kind") == "details")
    single = reqs.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n"), F.first("user_a").alias("user_a"), F.first("user_b").alias("user_b")
    ).where("n = 1").select("request_id", "user_a", "user_b")
    found = mutual.mutual_friends_for_pairs(src.adjacency_table(spark, base_dir), single)
    labels = graph.per_user(prof.profile_labels(prof.current_profiles(src.profiles_table(spark, base_dir))))
    ids = found.select("request_id", F.explode("mutual").alias("user_id"))
    lab = ids.join(labels, "user_id", "left").groupBy("request_id").agg(
        F.array_sort(F.collect_list("label")).alias("details"),
        F.count(F.when(F.col("label").isNull(), 1)).alias("n_unlabelled"),
    )
    return found.join(lab, "request_id", "left").select(
        "request_id", "user_a", "user_b", "n_mutual",
        F.coalesce("n_unlabelled", F.lit(0)).cast("bigint").alias("n_unlabelled"),
        F.coalesce("details", F.array().cast("array<string>")).alias("details"),
    )


def oldest_friend_age_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Oldest lister's age per user, from both line tables read as one mixed input."""
    lines = src.mixed_lines(src.load_table(spark, base_dir, "adjacency_lines"),
                            src.load_table(spark, base_dir, "profile_lines"))
    return jobs.oldest_friend_age_result(lines)


# ---------------------------------------------------------------- friendship events


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return src.load_table(spark, base_dir, "friend_events")


def clean_friend_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid, de-duplicated friendship events with normalised actions."""
    return fe.valid_events(_events(spark, base_dir))


def friendship_state_from_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current friends and pending requests per pair."""
    return fe.friendship_state(_events(spark, base_dir))


def friendships_as_of(spark: SparkSession, base_dir: str, instant: str = "2025-01-01 00:00:00") -> DataFrame:
    """Friend pairs standing at an instant."""
    return fe.friendships_as_of(_events(spark, base_dir), instant)


def daily_friendship_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standing friend pairs at the end of each day, with gains and losses."""
    return fe.daily_friendship_totals(_events(spark, base_dir))


def pending_request_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending friend requests sent and received per user."""
    return fe.pending_request_counts(_events(spark, base_dir))


def reciprocation_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each friend request took to be answered."""
    return fe.reciprocation_latency(_events(spark, base_dir))


def friendship_churn_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly adds, removes and active users."""
    return fe.friendship_churn_monthly(_events(spark, base_dir))


def approx_heavy_hubs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts receiving a large share of friendship events."""
    return fe.heavy_hubs(_events(spark, base_dir))


def new_friend_mutual_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mutual friends of each new friendship at the moment it formed."""
    return fe.new_friend_mutual_counts(_events(spark, base_dir))


def snapshot_event_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Friend pairs present only in the adjacency snapshot or only in the change stream."""
    g = _g(spark, base_dir).withColumn("_g", F.lit(True))
    s = fe.friend_pairs(_events(spark, base_dir)).select("user_a", "user_b").withColumn("_s", F.lit(True))
    j = g.join(s, ["user_a", "user_b"], "full_outer").where(F.col("_g").isNull() | F.col("_s").isNull())
    return j.select("user_a", "user_b",
                    F.when(F.col("_s").isNull(), F.lit("snapshot_only")).otherwise(F.lit("events_only")).alias("side"))


def export_adjacency_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current friendships from the change stream as adjacency text lines."""
    return fe.adjacency_lines_from_pairs(fe.friend_pairs(_events(spark, base_dir)).select("user_a", "user_b"))


def friendship_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many friendships of each month still stand after each further month."""
    return fe.friendship_retention(_events(spark, base_dir))


def hub_load_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of events and friend-list entries that touch each day's five busiest accounts."""
    return fe.hub_load_daily(_events(spark, base_dir), edge_list(spark, base_dir).select("user_id", "friend_id"))


def request_answers_as_submitted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mutual friends of each requested pair as the friendships stood when the request came in."""
    times = src.load_table(spark, base_dir, "pair_requests").select("request_id", "submitted_at")
    pairs = src.requests_table(spark, base_dir).select("request_id", "user_a", "user_b").distinct()
    return fe.answers_as_submitted(_events(spark, base_dir), pairs.join(times, "request_id"))


def event_feed_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily health of the change stream by source: volume, gaps, bad rows, and waits for late events."""
    return fe.feed_health(_events(spark, base_dir))


def weekly_friend_news(spark: SparkSession, base_dir: str, first_day: datetime.date = datetime.date(2025, 6, 2)) -> DataFrame:
    """Tell every user which friendships their friends began in the week from ``first_day``."""
    return friend_news(_events(spark, base_dir), prof.current_profiles(src.profiles_table(spark, base_dir)), first_day)


def suggested_friendships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every new friendship with the suggestion that led to it, if any."""
    return history.suggested_friendships(_events(spark, base_dir), src.load_table(spark, base_dir, "suggestion_outcomes"))


def suggestion_training_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the training table of answered suggestions, with the graph as each user saw it, and read it back."""
    path = scratch_path(spark, "suggestion_training")
    src.write_table(history.suggestion_training_table(
        src.load_table(spark, base_dir, "suggestion_outcomes"), _events(spark, base_dir)), path)
    return spark.read.parquet(path)


def suggestion_score_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which measure of closeness best tells accepted suggestions from rejected ones."""
    return sugg.suggestion_score_comparison(src.load_table(spark, base_dir, "suggestion_outcomes"), _g(spark, base_dir))


def suggestion_outcome_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suggestion acceptance rate by number of shared friends."""
    return sugg.suggestion_outcome_rates(src.load_table(spark, base_dir, "suggestion_outcomes"), _g(spark, base_dir))


# ---------------------------------------------------------------- profile changes


def profile_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile table after applying the change feed."""
    return pc.profile_merge(prof.current_profiles(src.profiles_table(spark, base_dir)),
                            src.load_table(spark, base_dir, "profile_changes"))


def profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every profile with its validity interval."""
    return pc.profile_history(prof.current_profiles(src.profiles_table(spark, base_dir)),
                              src.load_table(spark, base_dir, "profile_changes"))


def refresh_graph_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every stored table of the graph and its profiles; one row per table."""
    return stored_tables.refresh_graph_tables(
        spark, *(src.load_table(spark, base_dir, t) for t in ("adjacency_lines", "profile_lines", "profile_changes")),
        scratch_path(spark, "graph_tables"))


def research_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles coarse enough for a research release; the graph's edges are written beside them."""
    return stored_tables.release_for_research(
        spark, *(src.load_table(spark, base_dir, t) for t in ("adjacency_lines", "profile_lines")),
        scratch_path(spark, "research_release"))


def erase_deleted_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Friend lists without users whose profile was deleted; the other inputs are cleaned beside them."""
    names = ("adjacency_lines", "profile_lines", "friend_events", "suggestion_outcomes", "profile_changes")
    return stored_tables.erase_deleted_users(
        spark, {t: src.load_table(spark, base_dir, t) for t in names}, scratch_path(spark, "erased"))


def friends_in_new_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every move to another city, how many friends lived there and in the old city."""
    return pc.friends_in_new_city(_g(spark, base_dir), profile_history(spark, base_dir))


def suggestion_acceptance_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Acceptance scores of later suggestions from a model trained on earlier ones.

    The fitted pipeline is saved under the checkpoint root with the test
    ROC AUC next to it (``auc.json``), and logged.
    """
    import json
    import logging

    path = scratch_path(spark, "suggestion_model")
    scores, auc, _ = sugg.suggestion_acceptance_scores(
        src.load_table(spark, base_dir, "suggestion_outcomes"), _g(spark, base_dir), model_path=path + "/model"
    )
    spark.createDataFrame([(json.dumps({"test_roc_auc": auc}),)], "value string").write.text(path + "/auc.json")
    logging.getLogger(__name__).info("suggestion acceptance model: test ROC AUC %.4f", auc)
    return scores
