"""Queries that run the corpus operators with production settings, given a SparkSession and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rateio.llm import bit_slices, kneser_ney, licenses, quality, recipes
from rateio.llm.min_max_hash import Similarity
from rateio.llm.near_duplicates import group_near_duplicates
from rateio.llm.pii.patterns import PATTERN_KINDS
from rateio.llm.pii.tagger import detect_pii
from rateio.llm.repeated_passages import remove_repeated_passages
from rateio.llm.tables import read_table


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a SHA-256 digest of the pattern matches."""

    def serialise_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, data_dir, "documents")
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return detect_pii(
        docs.select("doc_id", "text"), recipes.train_pii_tagger(docs)
    ).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(serialise_spans(pattern_spans), 256).alias("base_sha256"),
        serialise_spans("spans").alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition and noise metrics, log-likelihood ratio and quality filter result."""
    docs = read_table(spark, data_dir, "documents")
    evaluated_df = quality.evaluate_quality(
        docs.select("doc_id", "text"), recipes.fit_quality_model(docs, data_dir)
    )
    return evaluated_df.drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    plan = recipes.build_mix_plan(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours of every 100th vector by quantised inner product, excluding self-matches."""
    vectors = bit_slices.quantise(read_table(spark, data_dir, "embeddings"))
    return bit_slices.search(
        bit_slices.build_index(vectors), vectors.filter(F.col("vec_id") % 100 == 0)
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find well-known licence notices and grants in each document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 400-byte substrings and hash the remaining text."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and flag the one to retain in each group."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), Similarity(shingle_words=2)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's sequence ID and offset after packing into 2,048-token training sequences."""
    return recipes.tokenize_and_pack(
        read_table(spark, data_dir, "documents"), with_ids=False
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram language model, holding out one seventh of the corpus from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), "text"
    )
    model = kneser_ney.fit_model(docs.filter("NOT held_out"))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return kneser_ney.score_documents(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )
