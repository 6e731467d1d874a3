"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the table directory. All stages but the
last preserve the input schema, including extra columns. Null text is treated as empty, rows with null or
duplicate IDs are processed like any other, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from bandfunnel.llm.corpus import read_table
from bandfunnel.llm.decontamination import find_contamination
from bandfunnel.llm.packing import explode_pieces, pack_documents
from bandfunnel.llm.quality_rules import apply_quality_rules
from bandfunnel.llm.simhash import drop_near_duplicates
from bandfunnel.llm.suffix_dedup import remove_repeats
from bandfunnel.llm.tokens import get_tokenizer_path
from bandfunnel.sources.scratch import materialize, temporary_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules (e.g. empty text) or their group's thresholds."""
    return apply_quality_rules(docs).where("kept").select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicate substrings of at least 200 bytes, and drop documents left with no words as a result.

    ``n_chars`` is recomputed for modified documents. All other documents pass through unchanged.
    """
    is_unchanged = col("n_removed") == 0
    text = col("kept_text")
    updated_doc = (
        col("document")
        .withField("text", text)
        .withField("n_chars", length(text).cast("bigint"))
    )
    deduped_df = remove_repeats(docs, min_bytes=200).where(
        is_unchanged | text.rlike(r"\S")
    )
    return deduped_df.select(
        when(is_unchanged, col("document")).otherwise(updated_doc).alias("row")
    ).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    flagged_df = find_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )
    return flagged_df.where(~col("contaminated")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents in order into 2048-token sequences and return each piece with its position and token IDs."""
    return explode_pieces(
        pack_documents(
            docs,
            get_tokenizer_path("word_bpe_49k.json"),
            end_id=1,
            sequence_length=2048,
        )
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with temporary_folder(spark, "pipeline") as temp_dir:
        for name, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), temp_dir / name)
        return materialize(last_stage(spark, docs, sf_dir))
