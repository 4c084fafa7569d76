"""Resolve not-modified captures of a web archive to the response they repeat.

A crawler that is told "not modified" stores no body. Such a revisit record
stands for the latest earlier full response of the same canonical URL, if the
validators of both agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plancast.llm.spread import FREQUENT, OFTEN

# Headers that a not-modified answer may update on the stored response.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary", "age", "warning")
# Query parameters that name a visit, not a page.
VISIT_PARAMETERS = ("utm_[a-z]+", "ref", "fbclid", "gclid", "sessionid")
# Captures of one URL are put in order within spans of this many seconds.
SPAN_SECONDS = 3600


def canonical_url(url: Column) -> Column:
    """One spelling for addresses of the same page.

    Scheme, leading "www." or "m.", default ports, fragments, visit parameters
    and a closing slash go; the host is lower-cased. A null URL stays null.
    """
    bare = F.regexp_replace(F.trim(url), "(?i)^https?://(?:www\\.|m\\.)?", "")
    bare = F.regexp_replace(bare, "#.*$", "")
    names = "|".join(VISIT_PARAMETERS)
    bare = F.regexp_replace(bare, f"(?<=[?&])(?:{names})=[^&]*(?:&|$)", "")
    bare = F.regexp_replace(bare, "[?&]+$", "")
    host = F.regexp_extract(bare, "^[^/?]*", 0)
    rest = F.regexp_replace(F.substring(bare, F.length(host) + 1, F.length(bare)), "/+$", "")
    return F.concat(F.regexp_replace(F.lower(host), ":(?:80|443)$", ""), rest)


def _lower_keys(headers: Column) -> Column:
    """Headers with lower-case names; of names that differ in case only, the last counts."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    last = F.transform(names, lambda n: F.element_at(F.filter(entries, lambda e: e["key"] == n), -1)["value"])
    return F.coalesce(F.map_from_arrays(names, last), F.create_map().cast("map<string,string>"))


def _same_tag(a: Column, b: Column) -> Column:
    weak = lambda tag: F.regexp_replace(tag, "^W/", "")
    return weak(a) == weak(b)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Every capture with the response it stands for.

    ``captures`` has record_id (unique), url, captured_at (timestamp), status
    (int), headers (map of strings) and body (string). Returns record_id, url,
    captured_at, refers_to, outcome, headers and body:

    * ``response``: a full response (status 200), which refers to itself;
    * ``resolved``: a 304 whose entity tags agree, or, where one side has no
      tag, whose last-modified dates agree; it takes the stored body and
      headers, updated by the headers that a 304 may carry;
    * ``changed``: validators disagree, ``unverified``: none to compare,
      ``orphan``: no earlier response; these keep their own headers, no body;
    * ``other``: any other status, unchanged.

    Of responses at the same time the largest record_id is the latest; a
    response at the very time of the revisit counts as earlier. Captures
    without URL or time are never matched. Further columns are ignored.
    """
    rows = captures.select(
        F.col("record_id"), F.col("url"), F.col("captured_at"), F.col("status"), _lower_keys(F.col("headers")).alias("headers"), F.col("body")
    )
    keys = rows.select("record_id", "captured_at", "status", canonical_url(F.col("url")).alias("page")).filter(
        F.col("page").isNotNull() & F.col("captured_at").isNotNull() & F.col("status").isin(200, 304)
    )
    keys = keys.withColumn("span", F.floor(F.unix_timestamp("captured_at") / SPAN_SECONDS))
    full = F.when(F.col("status") == 200, F.struct("captured_at", "record_id"))
    # The last response of each span is carried over, so one URL with a third of all
    # captures is ordered by as many tasks as it has spans.
    spans = keys.groupBy("page", "span").agg(F.max(full).alias("newest"))
    before = Window.partitionBy("page").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("page", "span", F.max("newest").over(before)["record_id"].alias("carried"))
    upto = Window.partitionBy("page", "span").orderBy("captured_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    matched = (
        keys.withColumn("inside", F.max(full).over(upto)["record_id"])
        .join(carried, ["page", "span"])
        .filter("status = 304")
        .select(F.col("record_id"), F.coalesce("inside", "carried").alias("origin"))
        .filter("origin is not null")
        .checkpoint()
    )
    # Responses with very many revisits, a bounded number of them, meet those in parts.
    often = matched.groupBy("origin").agg(F.count("*").alias("n")).filter(F.col("n") > OFTEN).orderBy(F.desc("n"), "origin").limit(FREQUENT)
    often = F.broadcast(often.select("origin", F.ceil(F.col("n") / OFTEN).alias("parts")))
    stored = (
        rows.filter("status = 200")
        .select(F.col("record_id").alias("origin"), F.col("headers").alias("old"), F.col("body").alias("old_body"))
        .join(often, "origin", "left")
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)))
        .drop("parts")
    )
    own = F.xxhash64("record_id")
    # Without a response to meet, any part will do.
    part = F.when(F.col("origin").isNull(), own).otherwise(F.pmod(own, F.coalesce("parts", F.lit(1))))
    revisits = rows.filter("status = 304").drop("body").join(matched, "record_id", "left").join(often, "origin", "left")
    revisits = revisits.withColumn("part", part).join(stored, ["origin", "part"], "left")
    tags = (F.col("old")["etag"], F.col("headers")["etag"])
    dates = (F.col("old")["last-modified"], F.col("headers")["last-modified"])
    outcome = (
        F.when(F.col("origin").isNull(), "orphan")
        .when(tags[0].isNotNull() & tags[1].isNotNull(), F.when(_same_tag(*tags), "resolved").otherwise("changed"))
        .when(dates[0].isNotNull() & dates[1].isNotNull(), F.when(dates[0] == dates[1], "resolved").otherwise("changed"))
        .otherwise("unverified")
    )
    fresh = F.map_filter("headers", lambda k, v: k.isin(*UPDATED_HEADERS))
    merged = F.map_concat(F.map_filter("old", lambda k, v: ~F.map_contains_key(fresh, k)), fresh)
    resolved = F.col("outcome") == "resolved"
    answered = revisits.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "captured_at",
        F.when(resolved, F.col("origin")).alias("refers_to"),
        "outcome",
        F.when(resolved, merged).otherwise(F.col("headers")).alias("headers"),
        F.when(resolved, F.col("old_body")).alias("body"),
    )
    # Captures with a body of their own pass without a shuffle.
    full = F.coalesce(F.col("status") == 200, F.lit(False))
    passed = rows.filter(~F.coalesce(F.col("status") == 304, F.lit(False))).select(
        "record_id",
        "url",
        "captured_at",
        F.when(full, F.col("record_id")).alias("refers_to"),
        F.when(full, "response").otherwise("other").alias("outcome"),
        "headers",
        "body",
    )
    return passed.unionByName(answered)
