"""The corpus operators applied to the tables of a folder, one query each."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaprofile.llm import (
    byte_bpe,
    exact_dedup,
    fingerprints,
    language_id,
    ngram_join,
    packing,
    personal_data,
    sharding,
    substring_dedup,
    token_counts,
    toxicity,
)
from seaprofile.llm.stored import stored


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in the packed training sequences."""
    pieces = packing.token_pieces(documents(spark, tables_dir))
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.place_pieces(stored(digests, "packing-pieces"))


def byte_balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, for 16 shards of near-equal bytes."""
    placed = sharding.assign_shards(documents(spark, tables_dir))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of every group with equal text."""
    return exact_dedup.mark_copies(documents(spark, tables_dir))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return ngram_join.near_duplicates(documents(spark, tables_dir), words=4,
                                      similarity=Fraction(17, 20))


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """A model fitted on two thirds of the labelled documents."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~toxicity.held_out())
    return toxicity.fit_toxicity(documents(spark, tables_dir), labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, and its toxic passages."""
    model = toxicity_model(spark, tables_dir)
    scores = toxicity.score_toxicity(documents(spark, tables_dir), model)
    return scores.select("doc_id", toxicity.held_out().alias("held_out"), "score",
                         (F.col("score") >= toxicity.FLAGGED).cast("int").alias("predicted"),
                         "passages")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_personal_data(documents(spark, tables_dir))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(*kinds: str):
        return F.filter("spans", lambda s: s.kind.isin(*kinds))

    return found.select(
        "doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in personal_data.BASE_KINDS),
        F.sha2(joined(of(*personal_data.BASE_KINDS)).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def unigram_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts.count_tokens(documents(spark, tables_dir))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    decoded = byte_bpe.round_trip(documents(spark, tables_dir))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def version_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, compared."""
    compared = fingerprints.compare_versions(documents(spark, tables_dir))
    return compared.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                           "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that several documents share, with the first document that has each."""
    return substring_dedup.repeated_passages(documents(spark, tables_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, tables_dir)
    model = language_id.fit_languages(docs.where(~language_id.held_out()))
    return (language_id.identify_languages(docs, model)
            .select("doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score"))
