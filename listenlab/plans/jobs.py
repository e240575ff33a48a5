"""Jobs: each reads the tables it needs from a base folder and returns a DataFrame.

Every function takes ``(spark, base_dir)``, where ``base_dir`` holds one
Parquet table per name (``listens.parquet``, ``tracks.parquet``, ...), and
returns the lazily planned result; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listenlab.operators import activity, artists as credits, backtest, clean, evaluate, ingest, labels, playlists, prepare, profile, recommend
from listenlab.sources.tables import read_table


def _t(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


# -- cleaning ---------------------------------------------------------------

def dedup_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest-fetched snapshot of every track."""
    (tracks,) = _t(spark, base_dir, "tracks")
    return clean.dedup_tracks(tracks)


def dedup_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest-fetched snapshot of every artist."""
    (artists,) = _t(spark, base_dir, "artists")
    return clean.dedup_artists(artists)


def dedup_listens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plays with exact repeats removed."""
    (listens,) = _t(spark, base_dir, "listens")
    return clean.dedup_listens(listens)


def primary_artist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tolerant primary artist ID of every catalogue track."""
    (tracks,) = _t(spark, base_dir, "tracks")
    return clean.primary_artist(tracks)


def temporal_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every play with its UTC hour and weekday."""
    (listens,) = _t(spark, base_dir, "listens")
    return clean.temporal_features(listens)


def track_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-ready track features of the catalogue."""
    (tracks,) = _t(spark, base_dir, "tracks")
    return clean.track_features(tracks)


def listening_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every listener's sessions, apart by more than 30 minutes."""
    (listens,) = _t(spark, base_dir, "listens")
    return activity.listening_sessions(listens)


def weekly_track_chart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 most played tracks of every week."""
    (listens,) = _t(spark, base_dir, "listens")
    return activity.weekly_chart(listens)


def genre_profile_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of each listener's plays fall to each genre."""
    listens, artists = _t(spark, base_dir, "listens", "artists")
    return credits.genre_profile(listens, artists)


def plan_missing_lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracks and artists to look up next, in batches of 50."""
    listens, tracks, artists = _t(spark, base_dir, "listens", "tracks", "artists")
    return credits.missing_lookups(listens, tracks, artists)


# -- labels, joins and aggregates -----------------------------------------

def track_playcounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plays per track over all users."""
    (listens,) = _t(spark, base_dir, "listens")
    return labels.track_playcounts(listens)


def taste_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean popularity and duration of preferred catalogue tracks."""
    tracks, listens = _t(spark, base_dir, "tracks", "listens")
    return labels.taste_profile(labels.catalogue_preference(tracks, listens, threshold=2))


def taste_profile_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listener taste profile over tracks they played at least twice."""
    tracks, listens = _t(spark, base_dir, "tracks", "listens")
    return labels.taste_profile_by_user(tracks, listens, threshold=2)


def user_track_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listener and track play statistics."""
    (listens,) = _t(spark, base_dir, "listens")
    return labels.user_track_stats(listens)


def training_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight-feature training table with the preference target."""
    listens, tracks, artists = _t(spark, base_dir, "listens", "tracks", "artists")
    return labels.training_table(listens, tracks, artists)


def listening_clock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plays and listeners per weekday and hour."""
    (listens,) = _t(spark, base_dir, "listens")
    return labels.listening_clock(listens)


# -- evaluation of scored holdout rows --------------------------------------

def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model confusion counts, empty cells included."""
    (scored,) = _t(spark, base_dir, "holdout_scores")
    return evaluate.confusion_matrix(scored)


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model, per class and averaged precision, recall and F1."""
    (scored,) = _t(spark, base_dir, "holdout_scores")
    return evaluate.classification_report(scored)


def summary_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model accuracy and averaged metrics."""
    (scored,) = _t(spark, base_dir, "holdout_scores")
    return evaluate.summary_metrics(scored)


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model ROC AUC of the class-1 score."""
    (scored,) = _t(spark, base_dir, "holdout_scores")
    return evaluate.roc_auc(scored)


def select_best_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The candidate with the best macro F1."""
    (scored,) = _t(spark, base_dir, "holdout_scores")
    return evaluate.select_best_model(scored)


# -- recommenders -----------------------------------------------------------

def standardize_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """z-scored content features of every complete catalogue track."""
    (tracks,) = _t(spark, base_dir, "tracks")
    return recommend.standardize_catalog(tracks)


def liked_centroid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request, the mean z-vector of its known liked tracks."""
    requests, tracks = _t(spark, base_dir, "like_requests", "tracks")
    cat = recommend.content_catalogue(tracks)
    zcat = recommend.standardize(cat, recommend.fit_moments(cat))
    return recommend.liked_centroid(requests, zcat)


def compare_recommenders(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the content and the collaborative recommender foresee the plays from June 2026 on."""
    listens, tracks = _t(spark, base_dir, "listens", "tracks")
    return backtest.compare_recommenders(listens, tracks)


def recommend_audio_content(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request, the 20 tracks that sound most like the liked ones."""
    requests, tracks, audio = _t(spark, base_dir, "like_requests", "tracks", "audio_features")
    return recommend.recommend_audio_content(requests, tracks, audio, k=20)


def recommend_content(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request, the 20 tracks closest to the liked centroid."""
    requests, tracks = _t(spark, base_dir, "like_requests", "tracks")
    return recommend.content_scores(requests, tracks, k=20)


def interaction_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sparse listener-by-track play counts."""
    (listens,) = _t(spark, base_dir, "listens")
    return recommend.interaction_matrix(listens)


def user_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cosine similarity of listeners sharing a track."""
    (listens,) = _t(spark, base_dir, "listens")
    return recommend.user_similarity(listens)


def recommend_collaborative(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request, the 20 best unplayed tracks by similar listeners' plays."""
    requests, listens = _t(spark, base_dir, "like_requests", "listens")
    return recommend.recommend_collaborative(requests, listens, k=20)


# -- ingest of landed responses ---------------------------------------------

def normalize_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """One profile row per account."""
    (responses,) = _t(spark, base_dir, "api_responses")
    return ingest.normalize_users(responses)


def normalize_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue rows from landed track lookups."""
    (responses,) = _t(spark, base_dir, "api_responses")
    return ingest.normalize_tracks(responses)


def normalize_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artist rows from landed artist lookups."""
    (responses,) = _t(spark, base_dir, "api_responses")
    return ingest.normalize_artists(responses)


def top_items_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranks 101-150 of every user's medium-term top tracks and artists."""
    (responses,) = _t(spark, base_dir, "api_responses")
    return ingest.top_items_slice(responses)


def lookup_top_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue records of tracks in the top slices."""
    responses, tracks = _t(spark, base_dir, "api_responses", "tracks")
    return ingest.lookup_top_tracks(responses, tracks)


def lookup_top_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artist records of artists in the top slices."""
    responses, artists = _t(spark, base_dir, "api_responses", "artists")
    return ingest.lookup_top_artists(responses, artists)


def flatten_playlists(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per playlist entry."""
    (responses,) = _t(spark, base_dir, "api_responses")
    return ingest.flatten_playlists(responses)


def recently_played_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's 50 latest distinct plays."""
    (listens,) = _t(spark, base_dir, "listens")
    return ingest.recently_played_latest(listens, limit=50)


# -- profiling --------------------------------------------------------------

def table_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column of the track export: type and non-null count."""
    (tracks,) = _t(spark, base_dir, "tracks")
    return profile.table_info(tracks)


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of the numeric audio features."""
    (af,) = _t(spark, base_dir, "audio_features")
    return profile.describe_numeric(af, profile.AUDIO_NUMERIC)


def describe_categorical(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and most frequent value of every text and boolean track column."""
    (tracks,) = _t(spark, base_dir, "tracks")
    return profile.describe_categorical(tracks)


def histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty-bin distributions of popularity and eight audio features."""
    tracks, af = _t(spark, base_dir, "tracks", "audio_features")
    return profile.histogram(profile.distribution_values(tracks, af))


def kde_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Density curves of popularity and eight audio features."""
    tracks, af = _t(spark, base_dir, "tracks", "audio_features")
    return profile.kde_curve(profile.distribution_values(tracks, af))


def correlate_track_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlations of the catalogue's own numbers with the audio features."""
    tracks, audio = _t(spark, base_dir, "tracks", "audio_features")
    return profile.correlations(clean.dedup_tracks(tracks).join(audio, "track_id", "left"), profile.TRACK_TABLE_NUMERIC)


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of the numeric audio features."""
    (af,) = _t(spark, base_dir, "audio_features")
    return profile.correlation_matrix(af, profile.AUDIO_NUMERIC)


def approx_feature_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of the numeric audio features."""
    (af,) = _t(spark, base_dir, "audio_features")
    return profile.approx_quartiles(af, profile.AUDIO_NUMERIC)


def approx_distinct_listeners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct listeners per track."""
    (listens,) = _t(spark, base_dir, "listens")
    return profile.approx_distinct_listeners(listens)


def related_tracks_from_playlists(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every track, the 20 that most often share its playlists."""
    (responses,) = _t(spark, base_dir, "api_responses")
    return playlists.related_tracks(responses)


def item_preference_report_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout metrics of each model by listener, to see whether heavy listeners dominate the report."""
    scored, rows = _t(spark, base_dir, "holdout_scores", "holdout_rows")
    return evaluate.listener_report(scored, rows)


# -- training preparation ---------------------------------------------------

def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per preference class with trainability flags."""
    (listens,) = _t(spark, base_dir, "listens")
    return prepare.class_balance(prepare.pair_rows(listens))


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced class weights of the preference target."""
    (listens,) = _t(spark, base_dir, "listens")
    return prepare.class_weights(prepare.pair_rows(listens))


def random_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded exact 80/20 split of the per-listener track rows."""
    (listens,) = _t(spark, base_dir, "listens")
    return prepare.random_split(prepare.pair_rows(listens), 0.2, seed=42)


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded 70/30 split keeping class shares."""
    (listens,) = _t(spark, base_dir, "listens")
    return prepare.stratified_split(prepare.pair_rows(listens), 0.3, seed=42)


def median_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training features with nulls replaced by their medians."""
    listens, tracks, artists = _t(spark, base_dir, "listens", "tracks", "artists")
    rows = labels.training_table(listens, tracks, artists)
    out = prepare.median_impute(rows, labels.TRAINING_FEATURES)
    return out.select("user_id", "track_id", *labels.TRAINING_FEATURES)


def one_hot_audio_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator slots of mode, key and time signature per analysed track."""
    (af,) = _t(spark, base_dir, "audio_features")
    return prepare.one_hot_slots(af)


def conform_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The item model's fifteen filled features per catalogue track."""
    tracks, artists, af = _t(spark, base_dir, "tracks", "artists", "audio_features")
    return labels.conform_features(tracks, artists, af)
