"""Landed API responses: schemas, usability checks and parsing.

A landed response is one row of ``api_responses``: who asked, which
endpoint and page, when it landed, the HTTP status and the body text. Bodies
are parsed with ``from_json`` against declared schemas, so only the fields
the jobs read are materialised and everything stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from listenlab.functions.columns import parse_instant

ALBUM = "struct<id:string,name:string,release_date:string>"
ARTIST_REF = "struct<id:string,name:string>"
TRACK = (f"struct<id:string,name:string,album:{ALBUM},artists:array<{ARTIST_REF}>,"
         "duration_ms:bigint,popularity:int,explicit:boolean>")
ARTIST = ("struct<id:string,name:string,genres:array<string>,followers:struct<total:bigint>,"
          "popularity:int>")

USER = "struct<id:string,display_name:string,country:string,product:string>"
NAMED = "struct<id:string,name:string>"
PLAY = f"struct<played_at:string,track:{TRACK},context:struct<type:string>>"

# Reasons a landed response is unusable, in the order they are checked.
QUARANTINE_REASONS = ["status", "null_body", "not_json", "empty_body", "error_body"]


def is_object(body: str = "body") -> Column:
    """Whether the whole body is one JSON object.

    A JSON parser stops where a value ends. So the body is read as the first of
    two elements of a list, the other being its digest: text after the object
    either breaks the list or keeps the digest from its place.
    """
    text, digest = F.col(body), F.md5(body)
    both = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')), "array<string>")
    return (F.size(both) == 2) & (F.get(both, 1) == digest) & F.btrim(text, F.lit(" \t\r\n")).startswith("{")


def quarantine_reason() -> Column:
    """The first reason that makes a response unusable, or null if usable."""
    keys = F.when(is_object(), F.json_object_keys("body"))
    return (F.when(F.col("status") != 200, "status")
            .when(F.col("body").isNull(), "null_body")
            .when(keys.isNull(), "not_json")
            .when(F.size(keys) == 0, "empty_body")
            .when(F.array_contains(keys, "error"), "error_body"))


def usable(responses: DataFrame, endpoint: str | list[str] | None = None) -> DataFrame:
    """Responses with status 200 whose body parses as a JSON object."""
    ok = (F.col("status") == 200) & is_object()
    if endpoint is not None:
        eps = [endpoint] if isinstance(endpoint, str) else endpoint
        ok = ok & F.col("endpoint").isin(eps)
    return responses.where(ok)


def elements(responses: DataFrame, kind: str, field: str = "items") -> DataFrame:
    """One row per element of a list in the bodies: its place ``pos`` and the element ``e``.

    Elements are parsed one by one as ``kind``, so an odd one costs only itself:
    it is null, as are those that are no objects.
    """
    texts = F.from_json("body", f"struct<{field}:array<string>>")[field]
    rows = responses.select(*(c for c in responses.columns if c != "body"), F.posexplode(texts).alias("pos", "_text"))
    return rows.withColumn("e", F.when(F.col("_text").startswith("{"), F.from_json("_text", kind))).drop("_text")


def first_landing_per_page(responses: DataFrame,
                           page_keys=("user_id", "endpoint", "time_range", "playlist_id", "page_offset")) -> DataFrame:
    """Keep one landing per page: the earliest ``fetched_at``, then lowest ID.

    Pages are identified by the request (user, endpoint, range, playlist,
    offset) with nulls comparing equal, as grouping keys do.
    """
    cols = responses.columns
    keys = list(page_keys)
    others = [c for c in cols if c not in keys]
    picked = responses.groupBy(*keys).agg(
        F.min_by(F.struct(*others), F.struct("fetched_at", "response_id")).alias("_r"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_r.{c}").alias(c) for c in cols])


def joined_ids(refs: Column, field: str = "id") -> Column:
    """Non-null, non-empty ``field`` of an array of records, comma-joined ('' if none)."""
    vals = F.filter(F.transform(refs, lambda a: a[field]), lambda x: x.isNotNull() & (x != ""))
    return F.coalesce(F.array_join(vals, ","), F.lit(""))


def play_rows(responses: DataFrame) -> DataFrame:
    """One row per element of ``items`` in usable recently-played bodies.

    Adds ``response_id``, ``fetched_at`` and ``pos`` (0-based list position)
    to the play columns, so callers can choose among repeats.
    """
    return elements(usable(responses, "recently_played"), PLAY).select(
        "response_id", "fetched_at", "pos", "user_id",
        parse_instant("e.played_at").alias("played_at"),
        F.col("e.track.id").alias("track_id"),
        joined_ids(F.col("e.track.artists")).alias("artist_ids"),
        F.col("e.context.type").alias("context_type"))
