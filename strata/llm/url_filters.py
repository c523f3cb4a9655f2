"""Filter web captures by dated URL lists.

A list changes over time: an entry is added, removed, perhaps added again.  Each
addition becomes an interval that ends with the entry's next change.  Every capture
is then judged by the entries that were active when it was fetched, not by today's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list``, ``pattern``, ``valid_from``, ``valid_to`` (null while active).

    ``entries`` has ``list``, ``pattern`` (a domain, or a host and path), ``action``
    (``add`` or ``remove``) and ``listed_at``.  Rows with a null are ignored, repeated
    rows count once; at equal times a removal comes first."""
    entries = entries.select("list", F.lower(F.regexp_replace("pattern", "/+$", "")).alias("pattern"), "action", "listed_at").na.drop().distinct()
    changes = Window.partitionBy("list", "pattern").orderBy("listed_at", F.col("action").desc())
    dated = entries.withColumn("valid_to", F.lead("listed_at").over(changes))
    return dated.where("action = 'add' and (valid_to is null or valid_to > listed_at)").select(
        "list", "pattern", F.col("listed_at").alias("valid_from"), "valid_to"
    )


def url_patterns(url: Column) -> Column:
    """All patterns that cover a URL: its host, every parent domain, and the host with
    each leading part of the path."""
    host = F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    path = F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://[^/?#]*/([^?#]*)", 1))
    labels, steps = F.split(host, r"\."), F.filter(F.split(path, "/+"), lambda x: x != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(
        F.filter(F.sequence(F.lit(0), F.size(steps)), lambda i: i > 0), lambda i: F.concat_ws("/", host, F.array_join(F.slice(steps, F.lit(1), i), "/"))
    )
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge every capture by the list entries active when it was fetched.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``; other columns are ignored.
    Returns these with ``blocked``, ``lists`` (sorted names of the lists that match) and
    ``pattern`` (the longest match).  A capture without URL, host or time matches
    nothing; every row is kept.
    """
    captures = captures.select("page_id", "url", "fetched_at")
    # Each (url, time) is judged once; a hot domain only meets its own few intervals,
    # and Spark splits its rows, since the result needs no rows of a domain together.
    asked = captures.distinct().select("url", "fetched_at", F.explode(url_patterns(F.col("url"))).alias("pattern"))
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    hits = asked.join(validity_intervals(entries), "pattern").where(active)
    found = hits.groupBy(F.col("url").alias("u"), F.col("fetched_at").alias("t")).agg(
        F.sort_array(F.collect_set("list")).alias("lists"), F.max_by("pattern", F.struct(F.length("pattern"), "pattern")).alias("pattern")
    )
    return captures.join(found, (F.col("url") == F.col("u")) & (F.col("fetched_at") == F.col("t")), "left").select(
        "page_id", "url", "fetched_at", F.col("pattern").isNotNull().alias("blocked"), F.coalesce("lists", F.array().cast("array<string>")).alias("lists"), "pattern"
    )
