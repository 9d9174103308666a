"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``: a session, the previous stage's output, and the data directory.
All but the last preserve the columns of ``docs``, including any extras. Empty input yields empty output. Filters
apply per ``doc_id``, so rows sharing an id are kept or dropped together. The first stage drops null ids.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, max_by, struct

from marginbook.functions.lineage import get_checkpoint_dir
from marginbook.functions.sizing import checkpoint_and_measure
from marginbook.llm.contamination import find_contamination
from marginbook.llm.jaccard import find_similarity_components
from marginbook.llm.jobs import predict_languages, read_table
from marginbook.llm.language import UNDETERMINED
from marginbook.llm.packing import pack_documents
from marginbook.llm.secret_scan import redact_secrets
from marginbook.sources.folders import Folder

# Low enough to keep bilingual texts and short texts whose words are shared by two languages.
MIN_LANGUAGE_SCORE = 0.3


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or have no dominant language among the ``lang`` training labels."""
    is_unidentified = (col("lang_pred") == UNDETERMINED) | (
        col("score") < MIN_LANGUAGE_SCORE
    )
    return _exclude_rejected(
        docs.filter(col("doc_id").isNotNull()),
        predict_languages(docs).filter(is_unidentified),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the smallest id. Texts without words are kept."""
    deduped_df = _exclude_rejected(
        docs, find_similarity_components(docs).filter("component_id != doc_id")
    )
    duplicate_ids = checkpoint_and_measure(
        docs.groupBy("doc_id")
        .count()
        .filter("count > 1 AND doc_id IS NOT NULL")
        .select("doc_id")
    )
    if not duplicate_ids.row_count:
        return deduped_df
    duplicates_df = deduped_df.join(duplicate_ids.rows, "doc_id", "left_semi").select(
        struct("*").alias("row")
    )
    one_per_id_df = duplicates_df.groupBy("row.doc_id").agg(
        max_by("row", col("row").cast("string")).alias("row")
    )
    return _exclude_rejected(deduped_df, duplicate_ids.rows).unionByName(
        one_per_id_df.select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that overlap passages in the ``benchmark`` table by 5% or more. Empty texts are kept."""
    return _exclude_rejected(
        docs,
        find_contamination(docs, read_table(spark, sf_dir, "benchmark")).filter(
            "contaminated"
        ),
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. All rows are kept, and null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack the token ids into sequences of 1,024. Null text is treated as empty."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each output is written as Parquet to a new directory under ``spark.checkpoint.dir`` and read back, so losing
    an executor recomputes at most part of one stage. The final documents are retained alongside the sequences
    that reference them; earlier intermediate tables are deleted once consumed.
    """
    run_dir = Folder(spark, f"{get_checkpoint_dir(spark)}/corpus-{uuid4().hex}")
    docs = read_table(spark, sf_dir, "documents")
    written_stages = []
    for name, stage in STAGES:
        if len(written_stages) > 1:
            run_dir.remove(written_stages.pop(0))
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(run_dir / name)
        docs = spark.read.schema(result_df.schema).parquet(run_dir / name)
        written_stages.append(name)
    return docs


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join on the rejected ids, broadcasting them when small enough to avoid shuffling the text."""
    rejected_ids_df = checkpoint_and_measure(
        rejected_df.select(col("doc_id").alias("rejected_id"))
    ).rows
    return docs.join(
        rejected_ids_df, docs["doc_id"] == rejected_ids_df["rejected_id"], "left_anti"
    )
