"""Model jobs: train, evaluate, compare, save and score preference classifiers.

Two targets exist. The item model predicts whether a catalogue track is
preferred (global play count at or above a threshold) from fifteen item
features. The comparison models predict whether a listener replays a track
(``preference``) from the eight training-table features. Holdout predictions
are returned in the shape of a scored holdout table (model, model_order,
keys, label, prediction, score), which the evaluation operators consume.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession, functions as F

from listenlab.functions.partitioning import even_parts
from listenlab.operators import evaluate, labels, prepare, replays, train
from listenlab.plans.jobs import _t
from listenlab.session import checkpoint_dir, output_dir
from listenlab.sources.tables import write_table
from listenlab.sources.versions import new_version

PAIR_KEYS = ["user_id", "track_id"]
REPLAY_CUTOFF = datetime(2026, 5, 1, tzinfo=timezone.utc)
COMPARISON = [("random_forest", 0), ("gradient_boosting", 1), ("boosted_fast", 2)]


def _materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def comparison_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training table with a stratified 70/30 side column (seed 42); the table is checkpointed."""
    listens, tracks, artists = _t(spark, base_dir, "listens", "tracks", "artists")
    rows = _materialize(labels.training_table(listens, tracks, artists))
    return prepare.stratified_split(rows, 0.3, seed=42, label="preference", keys=tuple(PAIR_KEYS))


def _sides(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split.where(F.col("side") == "train"), split.where(F.col("side") == "test")


def fit_comparison_model(name: str, train_rows: DataFrame, prepared: SQLTransformer | None = None):
    """Fit one candidate; ``prepared`` is the preprocessing if it was fitted on these rows before."""
    feats = labels.TRAINING_FEATURES
    if name == "random_forest":
        weighted = train.with_class_weights(train_rows, "preference")
        return train.fit_pipeline(weighted, feats, train.forest(50, max_depth=4, weight_col="weight",
                                                                label="preference"), "preference", prepared=prepared)
    step = 0.1 if name == "gradient_boosting" else 0.3
    return train.fit_pipeline(train_rows, feats, train.boosted(step, label="preference"), "preference", prepared=prepared)


def train_balanced_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class-weighted 50-tree forest of depth 4; returns its scored holdout rows."""
    tr, te = _sides(comparison_split(spark, base_dir))
    model = fit_comparison_model("random_forest", tr)
    return train.scored_holdout(model, te, "random_forest", 0, PAIR_KEYS, "preference")


def train_boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two boosted-tree models (learning rates 0.1 and 0.3); scored holdout rows of both."""
    tr, te = _sides(comparison_split(spark, base_dir))
    prepared = train.preprocessing_stage(tr, labels.TRAINING_FEATURES)
    parts = [train.scored_holdout(fit_comparison_model(n, tr, prepared), te, n, o, PAIR_KEYS, "preference")
             for n, o in COMPARISON[1:]]
    return parts[0].unionByName(parts[1])


def compare_preference_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the three candidates on one split, report them and save the best."""
    return fit_and_save_best(spark, base_dir).report


@dataclass
class Comparison:
    """Report and scored holdout of the candidates, the holdout's rows, and the folder of the best one's model."""

    report: DataFrame
    scored: DataFrame
    holdout: DataFrame
    folder: str


def fit_and_save_best(spark: SparkSession, base_dir: str) -> Comparison:
    """Fit the candidates on one split; that of the best macro F1 is saved (the earliest on ties).

    The model is saved with its preprocessing under ``output_dir(spark,
    "models")/best`` and the report next to it; those of earlier runs stay.
    """
    tr, te = _sides(comparison_split(spark, base_dir))
    prepared = train.preprocessing_stage(tr, labels.TRAINING_FEATURES)
    models = {n: fit_comparison_model(n, tr, prepared) for n, _ in COMPARISON}
    scored = None
    for n, o in COMPARISON:
        part = train.scored_holdout(models[n], te, n, o, PAIR_KEYS, "preference")
        scored = part if scored is None else scored.unionByName(part)
    scored = _materialize(scored)
    report = evaluate.model_report(scored)
    out = output_dir(spark, "models")
    report = spark.read.parquet(write_table(report, f"{out}/model_report"))
    best = report.where(F.col("is_best")).select("model").first()["model"]
    folder = new_version(f"{out}/best")
    train.save_model(models[best], folder)
    return Comparison(report, scored, te, folder)


def predict_preference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every training-table row with the balanced forest fitted on the train side."""
    split = comparison_split(spark, base_dir)
    tr, _ = _sides(split)
    model = fit_comparison_model("random_forest", tr)
    return train.predict(model, split, PAIR_KEYS + ["preference", "side"])


def score_with_saved_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the best comparison model, reload it and score the holdout rows with it."""
    best = fit_and_save_best(spark, base_dir)
    return train.predict(train.load_model(best.folder), best.holdout, PAIR_KEYS + ["preference"])


def _metadata_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    tracks, listens = _t(spark, base_dir, "tracks", "listens")
    items = labels.catalogue_preference(tracks, listens, threshold=2)
    return items.select("track_id", "popularity", "duration_ms",
                        F.col("explicit").cast("int").alias("explicit"), "preferred")


def train_metadata_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """100-tree forest on zero-filled popularity, duration and explicit.

    Seeded exact 80/20 split of the catalogue; returns the test report.
    """
    rows = _metadata_rows(spark, base_dir)
    split = prepare.random_split(_materialize(rows), 0.2, seed=42, keys=("track_id",))
    tr, te = _sides(split)
    feats = ["popularity", "duration_ms", "explicit"]
    model = train.fit_pipeline(tr, feats, train.forest(100, label="preferred"), "preferred",
                               fill=0.0, scale=False)
    scored = train.scored_holdout(model, te, "metadata_forest", 0, ["track_id"], "preferred")
    return evaluate.classification_report(scored)


def _item_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    tracks, artists, listens, af = _t(spark, base_dir, "tracks", "artists", "listens", "audio_features")
    feats = labels.conform_features(tracks, artists, af)
    lab = labels.labelled_items(tracks, artists, listens, threshold=2).select("track_id", "preferred")
    return feats.join(lab, "track_id")


@dataclass
class ItemClassifier:
    """A fitted item model and how it came about."""

    model: PipelineModel
    scored: DataFrame
    absent: list[str]  # features that the items lack
    stratified: bool  # whether the holdout keeps the class shares


def fit_item_classifier(items: DataFrame, trees: int = 300) -> ItemClassifier:
    """Fit a forest on the fifteen item features of labelled items, with a seeded 20% holdout.

    The holdout keeps the class shares if there are two classes of two rows or
    more. Features that ``items`` lacks are filled and take no part in splits. ``scored`` is the holdout.
    """
    absent = labels.absent_features(items)
    rows = _materialize(labels.with_item_features(items, ["track_id", "preferred"]))
    rows = _materialize(even_parts(rows, rows.count(), "track_id"))
    stratified = True
    try:
        split = prepare.stratified_split(rows, 0.2, seed=42, label="preferred", keys=("track_id",))
    except ValueError:
        split, stratified = prepare.random_split(rows, 0.2, seed=42, keys=("track_id",)), False
    tr, te = _sides(split)
    # Constant columns can't split a node, but would take the place of those that can in the forest's random choices.
    present = lambda features: [f for f in features if f not in absent]
    model = train.fit_pipeline(tr, present(labels.ITEM_NUMERIC), train.forest(trees, label="preferred"), "preferred",
                               categorical=present(labels.ITEM_CATEGORICAL), fill=0.0)
    scored = _materialize(train.scored_holdout(model, te, "item_forest", 0, ["track_id"], "preferred"))
    return ItemClassifier(model, scored, absent, stratified)


def train_item_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """300-tree forest on the fifteen item features; returns the holdout report row."""
    return evaluate.model_report(fit_item_classifier(_item_rows(spark, base_dir)).scored)


def train_without_audio_features(spark: SparkSession, base_dir: str, threshold: int = 20) -> DataFrame:
    """The item classifier on labelled items as the features stage leaves them, without audio columns.

    Returns the holdout's metrics by class. What the fit had to make do with,
    and its ROC AUC, are written next to the saved model.
    """
    tracks, artists, listens = _t(spark, base_dir, "tracks", "artists", "listens")
    fitted = fit_item_classifier(labels.labelled_items(tracks, artists, listens, threshold))
    out = output_dir(spark, "item_model")
    train.save_model(fitted.model, new_version(f"{out}/model"))
    facts = evaluate.roc_auc(fitted.scored).select(
        F.lit(",".join(fitted.absent)).alias("absent_features"), F.lit(fitted.stratified).alias("stratified"), "roc_auc")
    write_table(facts, f"{out}/training")
    return evaluate.classification_report(fitted.scored).drop("model")


def preference_class_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three preference models on one split, with the metrics of each class."""
    best = fit_and_save_best(spark, base_dir)
    write_table(evaluate.confusion_matrix(best.scored), f"{output_dir(spark, 'models')}/confusion_matrix")
    order = F.element_at(F.create_map(*(F.lit(x) for pair in COMPARISON for x in pair)), F.col("model"))
    return evaluate.classification_report(best.scored).select(order.alias("model_order"), "row", "precision", "recall", "f1", "support")


def predict_replays(spark: SparkSession, base_dir: str, cutoff: datetime = REPLAY_CUTOFF) -> DataFrame:
    """How likely a listener is to come back to a track, judged at the first play.

    Learns from first plays whose outcome was known before ``cutoff`` and scores
    those from then on whose outcome is known by now. The model and the metrics
    on the scored rows are written under ``output_dir(spark, "replays")``. With
    fewer than two classes to learn from there is no model, and ``probability`` is null.
    """
    listens, tracks, artists = _t(spark, base_dir, "listens", "tracks", "artists")
    latest = listens.where("track_id is not null").agg(F.max("played_at").alias("latest")).first()["latest"]
    rows = _materialize(replays.first_plays(listens, tracks, artists))
    outcome = replays.days_after("first_played_at")
    known = rows.where(outcome < F.lit(cutoff))
    later = rows.where((F.col("first_played_at") >= F.lit(cutoff)) & (outcome <= F.lit(latest)))
    columns = ["user_id", "track_id", "first_played_at", *replays.FEATURES, "replayed"]
    if known.select("replayed").distinct().count() < 2:
        return later.select(*columns, F.lit(None).cast("double").alias("probability"))
    forest = train.forest(50, max_depth=4, weight_col="weight", label="replayed")
    model = train.fit_pipeline(train.with_class_weights(known, "replayed"), replays.FEATURES, forest, "replayed")
    out = output_dir(spark, "replays")
    train.save_model(model, new_version(f"{out}/model"))
    scored = _materialize(train.predict(model, later, columns))
    judged = scored.select(F.lit("replays").alias("model"), F.col("replayed").alias("label"), "prediction", "score")
    write_table(evaluate.classification_report(judged), f"{out}/report")
    write_table(evaluate.roc_auc(judged), f"{out}/roc_auc")
    return scored.select(*columns, F.col("score").alias("probability"))
