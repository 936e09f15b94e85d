"""Readers, quarantines and sinks for the text inputs and tables."""

from pyspark.sql import DataFrame, SparkSession

from circlegraph.sources.adjacency import (
    MalformedInputError,
    adjacency_quarantine,
    parse_adjacency_lines,
    read_adjacency,
    read_adjacency_strict,
)
from circlegraph.sources.mixed import classify_mixed, mixed_lines, read_mixed, split_mixed
from circlegraph.sources.profiles import (
    PROFILE_FIELDS,
    parse_profile_lines,
    profile_quarantine,
    read_profiles,
)
from circlegraph.sources.requests import parse_pair_requests, request_pieces, request_quarantine
from circlegraph.sources.tables import load_table, path_exists, read_text_lines, table_path


def adjacency_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed friend lists parsed from ``<base_dir>/adjacency_lines``."""
    return read_adjacency(load_table(spark, base_dir, "adjacency_lines"))


def profiles_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed profiles parsed from ``<base_dir>/profile_lines``."""
    return read_profiles(load_table(spark, base_dir, "profile_lines"))


def requests_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed pair requests from ``<base_dir>/pair_requests``."""
    return parse_pair_requests(load_table(spark, base_dir, "pair_requests"))


__all__ = [
    "MalformedInputError",
    "PROFILE_FIELDS",
    "adjacency_quarantine",
    "adjacency_table",
    "classify_mixed",
    "load_table",
    "mixed_lines",
    "parse_adjacency_lines",
    "parse_pair_requests",
    "parse_profile_lines",
    "path_exists",
    "profile_quarantine",
    "profiles_table",
    "read_adjacency",
    "read_adjacency_strict",
    "read_mixed",
    "read_profiles",
    "read_text_lines",
    "request_pieces",
    "request_quarantine",
    "requests_table",
    "split_mixed",
    "table_path",
]
