"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from listenlab.llm import audit, bpe, codes, fingerprints, jaccard, language, mixing, pii, repeats, secrets, toxicity, vectors, warc
from listenlab.llm.common import bucket, new_folder, read_documents, saved

RANKS = "byte_bpe_50k.tiktoken"
MIX_WEIGHTS = [5.0, 2.0, 1.0]


def rank_file() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out from training."""
    docs = read_documents(spark, base_dir)
    held_out = bucket("doc_id", 4) == 2
    model = language.train(docs.where(~held_out & F.col("lang").isNotNull()))
    return language.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def tokenize_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes they decode to."""
    encoded = bpe.encode(read_documents(spark, base_dir), rank_file())
    return bpe.decode(encoded, rank_file()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def find_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of those kinds, and all spans."""
    kinds = ["email", "ip", "card", "phone"]
    of = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    return pii.detect(read_documents(spark, base_dir)).select(
        "doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in kinds),
        F.sha2(pii.spans_text(F.concat(*map(of, kinds))), 256).alias("base_sha256"),
        pii.spans_text(F.flatten(F.array(*map(of, pii.KINDS)))).alias("spans"))


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from training."""
    docs = read_documents(spark, base_dir).select("doc_id", "text")
    held_out = bucket("doc_id", 5) == 0
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.train(toxicity.labelled_texts(docs, labels.where(~held_out)))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def fingerprint_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose last third comes from the next document."""
    # The place in the input tells rows apart that have no id or the same one.
    docs = read_documents(spark, base_dir)
    row = F.struct("doc_id", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    # The type that saved tables have; joins of any other would cast it and deal out the terms once more.
    row = row.cast(f"struct<doc_id:{docs.schema['doc_id'].dataType.simpleString()},file:long,at:long>")
    docs = docs.select(row.alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    lengths = docs.select("row", F.length("text").alias("n_chars"))
    following = fingerprints.neighbours(docs, "row").withColumnRenamed("next_id", "next_row")
    pairs = following.join(lengths, "row").withColumn("cut", F.floor(F.col("n_chars") / 3).cast("int"))
    donors = (docs.join(pairs.withColumnsRenamed({"row": "edited_row", "next_row": "row"}), "row")
              .select(F.col("edited_row").alias("row"), "n_chars", "cut", F.expr("substring(text, 1, cut)").alias("tail")))
    edited = F.concat(F.expr("substring(text, 1, n_chars - cut)"), F.col("tail"))
    both = docs.join(donors, "row").withColumn("edited", edited)
    facts = ["row", F.col("n_chars").cast("long").alias("n_chars"), F.unhex(F.sha2("edited", 256)).alias("edited_digest")]
    texts = both.select(*facts, F.explode(F.array(
        F.struct(F.lit(0).alias("version"), "text"), F.struct(F.lit(1).alias("version"), F.col("edited").alias("text")))).alias("t"))
    # The facts go along as keys, so the long texts are joined only once. Every term carries them: keep them short.
    names = ["row", "n_chars", "edited_digest"]
    prints = fingerprints.fingerprint(texts.select(*names, "t.*"), saved(fingerprints.build_lexicon(docs)), [*names, "version"])
    prints = saved(prints.groupBy(*names).agg(*(
        F.max(F.when(F.col("version") == v, F.col("fingerprint"))).alias(name) for v, name in enumerate(["fingerprint", "edited_fingerprint"]))))
    after = prints.select(F.col("row").alias("next_row"), F.col("fingerprint").alias("next_fingerprint"))
    return prints.join(following, "row").join(after, "next_row").select(
        "row.doc_id", "n_chars", F.lower(F.hex("edited_digest")).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document, sources weighing 5, 2, 1 in turn."""
    mixed = mixing.mix(read_documents(spark, base_dir), MIX_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def find_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of those kinds, and all spans."""
    kinds = ["assign", "access", "hex"]
    of = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return secrets.scan(read_documents(spark, base_dir)).select(
        "doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in kinds),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(kinds))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size of every document's shingle set and the lowest id of its group of near-duplicates."""
    return jaccard.near_duplicates(read_documents(spark, base_dir))


def group_similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and group of every embedding among those with its label."""
    return vectors.near_duplicates(spark.read.parquet(f"{base_dir}/embeddings.parquet"))


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere in passages of 200 bytes, and a digest of the rest."""
    parts = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return repeats.remove_repeats(read_documents(spark, base_dir)).select(
        "doc_id", "n_bytes", parts.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def compress_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code and error of every embedding, the error of all with its label, and a digest of the codebooks."""
    coded, books = codes.encode(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    coded = saved(coded)
    totals = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def audit_filters(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order of applying them."""
    return audit.audit_filters(read_documents(spark, base_dir), spark.read.parquet(f"{base_dir}/labels.parquet"))


def rewrite_archives(records: DataFrame) -> DataFrame:
    """Write records of ARC archives as WARC archives, read those again and describe every page in them.

    ``records`` are those of ``warc.read_arc`` with a ``page_id``, null where a
    record is no page.
    """
    path = new_folder(records.sparkSession)
    warc.write_warc(warc.to_warc(records, "page_id"), path)
    field = lambda name: F.col("headers")[name]
    page = lambda name: F.regexp_extract(field(name), r"^<urn:record:(-?\d+)>$", 1).cast("long")
    revisit = field("warc-type") == "revisit"
    # A revisit holds no payload, so what it says of the one that it refers to counts.
    return warc.read_warc(records.sparkSession, path).where(field("warc-type").isin("response", "revisit")).select(
        page("warc-record-id").alias("page_id"),
        F.when(revisit, field("payload-length").cast("long")).otherwise(F.length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.substring_index(field("warc-payload-digest"), ":", -1)).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        field("warc-type").alias("record_type"), F.when(revisit, page("warc-refers-to")).alias("refers_to"))
