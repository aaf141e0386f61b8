"""Dated URL lists applied to web captures as of the time each one was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOST = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#@]+)"
_NUMERIC = r"^[0-9.]+$"


def host_of(url: Column) -> Column:
    """The host of an absolute URL in lower case, or an empty text."""
    return F.regexp_replace(F.regexp_extract(F.lower(url), _HOST, 1), r"\.+$", "")


def page_of(url: Column) -> Column:
    """Host and path, without scheme, user, port, query, fragment and a slash at the end."""
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    return F.concat(host_of(url), F.regexp_replace(path, "/+$", ""))


def _names(url: Column) -> Column:
    """What a list entry may call a page: the page, its host, and every domain above it with a dot."""
    parts = F.split(host_of(url), r"\.")
    above = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), ".")
    )
    hosts = F.when(host_of(url).rlike(_NUMERIC), F.array(host_of(url))).otherwise(above)
    return F.when(host_of(url) != "", F.array_distinct(F.concat(F.array(page_of(url)), hosts))).otherwise(F.array(F.lit("")))


def active_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated changes (list, entry, changed_at, change) into the times in which an entry was active.

    ``change`` is 'add' or 'remove'; of changes at one time the removal counts.
    An interval holds its start but not its end; without a later change the end
    is null. Rows with a null time, list or entry, or another change, are ignored.
    """
    known = entries.where(F.col("change").isin("add", "remove") & (F.trim("entry") != "") & F.col("changed_at").isNotNull() & F.col("list").isNotNull())
    name = F.regexp_replace(F.trim("entry"), "/+$", "")
    name = F.concat(F.lower(F.substring_index(name, "/", 1)), F.expr("substr(trim(entry), length(substring_index(trim(entry), '/', 1)) + 1)"))
    changes = known.groupBy("list", F.regexp_replace(name, "/+$", "").alias("name"), "changed_at").agg(F.max("change").alias("change"))
    following = F.lead("changed_at").over(Window.partitionBy("list", "name").orderBy("changed_at"))
    return changes.withColumn("until", following).where("change = 'add'").select("list", "name", F.col("changed_at").alias("since"), "until")


def apply_url_lists(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """Judge every capture by the list entries that were active when it was fetched.

    An entry is a domain, which covers all hosts below it, or a page (host and
    path). Returns one row for each distinct capture: its id, url and time,
    ``lists`` (names of the lists that hold it, sorted), ``n_entries`` and
    ``blocked``. A capture without a time or a readable host is on no list.

    Captures meet intervals on equal names, so a host with a large part of all
    captures is a skewed join key that adaptive execution splits.
    """
    names = [F.col(f"`{c}`").alias(n) for c, n in ((id_col, "_id"), (url_col, "_url"), (time_col, "_time"))]
    named = captures.select(*names).distinct().withColumn("name", F.explode(F.coalesce(_names(F.col("_url")), F.array(F.lit("")))))
    active = (F.col("_time") >= F.col("since")) & (F.col("until").isNull() | (F.col("_time") < F.col("until")))
    intervals = active_intervals(entries)
    met = named.join(intervals, (named["name"] == intervals["name"]) & active, "left")
    found = met.groupBy("_id", "_url", "_time").agg(F.array_sort(F.collect_set("list")).alias("lists"), F.count("list").alias("n_entries"))
    return found.select(
        F.col("_id").alias(id_col), F.col("_url").alias(url_col), F.col("_time").alias(time_col), "lists", "n_entries", (F.col("n_entries") > 0).alias("blocked")
    )
