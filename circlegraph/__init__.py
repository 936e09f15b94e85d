"""circlegraph: friendship-graph analytics as Spark DataFrame jobs.

The package reads adjacency-list text (``<user>\\t<friend>,<friend>,...``),
comma-separated user profiles, a friendship change stream and a profile
change feed, and answers questions about them: mutual friends of friend
pairs, the pair with the most mutual friends, names and birth dates of
mutual friends, the age of each user's oldest friend, and a family of
graph, profile and stream analytics built on the same parsed tables.

Every operator is a function from DataFrames to DataFrames written with
built-in Spark expressions, so Catalyst can push filters into the scans,
prune columns and pick join strategies.

Subpackages:

* ``sources``   -- text parsers, quarantines, table loaders and text sinks
* ``functions`` -- reusable column expressions (id parsing, labels, ages)
* ``operators`` -- graph, mutual-friend, profile, event and sketch operators
* ``plans``     -- the end-to-end batch jobs with their command line
* ``streaming`` -- Structured Streaming versions of the stream jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
