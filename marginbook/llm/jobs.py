"""Jobs that run the operators on the full tables in a data directory, using production settings.

The directory holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet. These jobs
return flat columns that are easy to store and compare; call the operators directly for detailed results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from marginbook.functions.frames import create_summary_df
from marginbook.llm import (
    contamination,
    jaccard,
    language,
    licences,
    neighbours,
    packing,
    quality,
    secret_scan,
    urls,
)
from marginbook.llm.columns import join_sorted_distinct
from marginbook.llm.licence_templates import FAMILY_NAMES
from marginbook.llm.substrings import remove_repeated_passages
from marginbook.llm.training import held_out

MIN_GOOD_QUALITY_SCORE = 0.7
QUERY_ID_MODULUS = 50

# Host, path prefix and verdict.
URL_RULES = (
    ("net", "/", urls.BLOCK),
    ("example.net", "/en/", urls.ALLOW),
    ("example.com", "/de/", urls.BLOCK),
    ("org", "/fr/", urls.ALLOW),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how document chunks are packed into sequences of 1,024 tokens."""
    return plan_sequences(read_table(spark, data_dir, "documents"))


def plan_sequences(documents: DataFrame) -> DataFrame:
    """Assign chunks to sequences, replacing their token IDs with a checksum to avoid shuffling the IDs."""
    return packing.assign_to_sequences(
        packing.tokenize_and_split(documents)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 25% ``held_out`` split."""
    documents = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    predicted = (col("score") >= MIN_GOOD_QUALITY_SCORE).cast("int")
    return quality.score_quality(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a CRF trained without the 25% ``held_out`` split."""
    return predict_languages(read_table(spark, data_dir, "documents"))


def predict_languages(documents: DataFrame) -> DataFrame:
    predictions = language.identify_languages(
        documents, language.fit_language_model(documents.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), col("lang").alias("lang_pred"), "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours among all embeddings for each one whose ID is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    return neighbours.nearest_neighbours(
        vectors, queries, neighbours.fit_codebook(vectors)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and a 75% Jaccard threshold."""
    return jaccard.find_similarity_components(read_table(spark, data_dir, "documents"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, returning the remaining text and the removed spans."""
    removed_spans = transform(
        "removed", lambda span: concat_ws(":", span.start, span.end)
    )
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (col("n_shared") > 0).alias("has_repeats"),
        "n_shared",
        "n_removed",
        array_join(removed_spans, ",").alias("removed_spans"),
        "text",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest of pattern matches, plus all detected spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to ``URL_RULES``. Pages that match no rule are allowed."""
    rules = create_summary_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return urls.apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document names one of the four licence families, all matched labels and the highest score."""
    findings = licences.scan_licences(read_table(spark, data_dir, "documents"))
    return findings.withColumn(
        "base", F.filter("matches", lambda match: match.template < len(FAMILY_NAMES))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        join_sorted_distinct(col("base.label")).alias("base_labels"),
        join_sorted_distinct(col("matches.label")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with 13-word windows of benchmark items, with a digest of the matched item IDs."""
    documents, benchmark = (
        read_table(spark, data_dir, table_name)
        for table_name in ("documents", "benchmark")
    )
    item_ids = array_distinct(array_compact("matches.item_id"))
    return contamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(join_sorted_distinct(item_ids), 256).alias("items_sha256"),
        "contaminated",
    )
