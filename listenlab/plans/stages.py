"""Stage jobs: the pipeline steps that land tables as well as returning one.

Each stage reads its inputs from ``base_dir``, writes its outputs under
``output_dir(spark, <stage>)`` (``listenlab.output.dir`` when set, else the
shared checkpoint folder), and returns its main table read back from what it
wrote. Each run writes a new version, so results of earlier runs, also of
other inputs, stay readable. Reading back cuts the lineage, so a lost executor later recomputes
from the written files rather than from the raw inputs.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from listenlab.operators import clean, evaluate, ingest, labels, profile, recommend
from listenlab.plans.jobs import _t
from listenlab.session import checkpoint_dir, output_dir
from listenlab.sources.tables import load_raw, profile_long, write_table
from listenlab.sources.versions import write_version


def _land(spark: SparkSession, df: DataFrame, stage: str, name: str,
          skip_if_empty: bool = False) -> DataFrame | None:
    folder = write_table(df, f"{output_dir(spark, stage)}/{name}", skip_if_empty=skip_if_empty)
    return spark.read.parquet(folder) if folder else None


def collect_landed_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collect stage: raw listens, tracks and artists from landed responses.

    Unusable responses are skipped; the play table is not written when it
    has no rows. Returns the raw play table.
    """
    (responses,) = _t(spark, base_dir, "api_responses")
    tables = ingest.collect_tables(responses)
    _land(spark, tables["tracks"], "collect", "tracks")
    _land(spark, tables["artists"], "collect", "artists")
    plays = _land(spark, tables["listens"], "collect", "listens", skip_if_empty=True)
    return plays if plays is not None else tables["listens"]


def preprocess_raw_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preprocess stage: items (track + primary artist) and de-duplicated listens."""
    tracks, artists, listens = _t(spark, base_dir, "tracks", "artists", "listens")
    _land(spark, clean.dedup_listens(listens), "preprocess", "listens")
    return _land(spark, labels.build_items(tracks, artists), "preprocess", "items")


def build_preference_features(spark: SparkSession, base_dir: str, threshold: int = 2) -> DataFrame:
    """Features stage: labelled items, time-featured listens and the taste profile."""
    tracks, artists, listens = _t(spark, base_dir, "tracks", "artists", "listens")
    # Written first: repeated plays are dropped once for both tables.
    plays = _land(spark, labels.listens_with_time(listens), "features", "listens_temporal")
    labelled = _land(spark, labels.labelled_items(tracks, artists, plays, threshold, dedup_plays=False),
                     "features", "items_labeled")
    _land(spark, profile_long(labels.taste_profile(labelled)), "features", "user_profile")
    return labelled.select(*labels.LABEL_COLUMNS)


def label_from_raw_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-pass labelling from raw exports, every play counted, threshold 2."""
    tracks, artists, listens = _t(spark, base_dir, "tracks", "artists", "listens")
    out = labels.labelled_items(tracks, artists, listens, threshold=2, dedup_plays=False)
    return _land(spark, out, "label_from_raw", "items_labeled").select(*labels.LABEL_COLUMNS)


def label_csv_exports(spark: SparkSession, export_dir: str, threshold: int = 2, strict: bool = False) -> DataFrame:
    """Labelled items from headered CSV exports of tracks, artists and listens.

    The first record of a track or artist counts. The items are also written as
    headered CSV. ``strict`` fails on a play time that does not parse.
    """
    raw = load_raw(spark, export_dir, strict=strict)
    checkpoint_dir(spark)
    items = labels.labelled_items(raw["tracks"], raw["artists"], raw["listens"], threshold).checkpoint()
    write_table(items, f"{output_dir(spark, 'label_exports')}/items_labeled", fmt="csv")
    return items


# Labels are published as of midnight UTC on the first of these months.
LABEL_CUTOFFS = [datetime(2026, month, 1, tzinfo=timezone.utc) for month in range(2, 8)]


def publish_label_versions(spark: SparkSession, base_dir: str, cutoffs: list[datetime] = LABEL_CUTOFFS) -> DataFrame:
    """Publish the labelled catalogue as of each cut-off; returns what each version changed.

    Every version is a complete table of its own, named by its date, which
    readers see once it is complete. A version that is published already stays.
    """
    tracks, listens = _t(spark, base_dir, "tracks", "listens")
    checkpoint_dir(spark)
    states = labels.label_states(tracks, listens, cutoffs).checkpoint()
    home = f"{output_dir(spark, 'labels')}/{hashlib.md5(base_dir.encode()).hexdigest()[:10]}"
    for cutoff in cutoffs:
        version = states.where(F.col("version") == F.lit(cutoff.date()))
        write_version(version.select("track_id", "playcount", "preferred"), home, name=str(cutoff.date()))
    return states.where(~F.col("preferred").eqNullSafe(F.col("before"))).select("version", "track_id", "playcount", "preferred")


def taste_profile_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored taste profile: (metric, value) rows, replacing the previous one."""
    tracks, listens = _t(spark, base_dir, "tracks", "listens")
    prof = labels.taste_profile(labels.catalogue_preference(tracks, listens, threshold=2))
    return _land(spark, profile_long(prof), "features", "taste_profile")


def catalog_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coverage counts of the raw exports, written as a validation record."""
    listens, tracks, artists, af = _t(spark, base_dir, "listens", "tracks", "artists", "audio_features")
    return _land(spark, labels.catalog_coverage(listens, tracks, artists, af), "validation", "catalog_coverage")


def dedup_landed_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landing table with re-landed responses collapsed."""
    (responses,) = _t(spark, base_dir, "api_responses")
    return _land(spark, ingest.dedup_landed_responses(responses), "landing", "api_responses_dedup")


def quarantine_bad_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine table of unusable landed responses."""
    (responses,) = _t(spark, base_dir, "api_responses")
    return _land(spark, ingest.quarantine_bad_responses(responses), "landing", "quarantine")


def playlist_audio_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The playlist export with audio features."""
    responses, af = _t(spark, base_dir, "api_responses", "audio_features")
    return _land(spark, ingest.playlist_audio_export(responses, af), "playlists", "playlist_tracks")


def model_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model comparison report table."""
    (scored,) = _t(spark, base_dir, "holdout_scores")
    return _land(spark, evaluate.model_report(scored), "models", "model_report")


def recommend_all_users_collaborative(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collaborative recommendations for every listener, written per user."""
    (listens,) = _t(spark, base_dir, "listens")
    return _land(spark, recommend.recommend_all_users(listens, k=20), "recommend", "all_users")


def recommend_for_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hybrid recommendations for every request, written per request."""
    requests, tracks, listens = _t(spark, base_dir, "like_requests", "tracks", "listens")
    out = recommend.recommend_hybrid(requests, tracks, listens, k=20)
    return _land(spark, out, "recommend", "requests")


def profile_track_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile the track export with its audio features in one run.

    The catalogue (earliest snapshot per track) is left-joined to its audio
    features; column info, numeric and categorical summaries, histograms,
    density curves and correlations are written under
    ``output_dir(spark, "profile")``. Returns the numeric summary.
    """
    tracks, af = _t(spark, base_dir, "tracks", "audio_features")
    table = clean.dedup_tracks(tracks).join(af, "track_id", "left")
    numeric = ["duration_ms", "popularity", *profile.AUDIO_NUMERIC]
    values = profile.distribution_values(tracks, af)
    _land(spark, profile.table_info(table), "profile", "table_info")
    _land(spark, profile.describe_categorical(table), "profile", "describe_categorical")
    _land(spark, profile.histogram(values), "profile", "histogram")
    _land(spark, profile.kde_curve(values), "profile", "kde_curve")
    _land(spark, profile.correlation_matrix(table, numeric), "profile", "correlation_matrix")
    return _land(spark, profile.describe_numeric(table, numeric), "profile", "describe_numeric")
