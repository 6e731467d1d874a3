"""Queries that run each corpus operator on a full table and reduce its output to comparable counts and checksums."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from bandfunnel.llm.corpus import read_table, text_or_empty
from bandfunnel.llm.cotraining import score_quality
from bandfunnel.llm.decontamination import find_contamination
from bandfunnel.llm.language_model import score_documents, train_language_model
from bandfunnel.llm.packing import explode_pieces, renumber_sequences, pack_documents
from bandfunnel.llm.quality_rules import apply_quality_rules
from bandfunnel.llm.sharding import assign_hilbert_shards
from bandfunnel.llm.simhash import near_duplicate_groups
from bandfunnel.llm.site_templates import extract_main_text
from bandfunnel.llm.suffix_dedup import remove_repeats
from bandfunnel.llm.token_files import read_token_files, write_token_files
from bandfunnel.llm.tokens import get_tokenizer_path
from bandfunnel.sources.scratch import new_scratch_path


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings and return each document's removal counts and a hash of the remainder."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, using co-trained text and metadata models."""
    return score_quality(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 3)."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by row count, in Hilbert order of language, source and length."""
    dimensions = ["lang", "source", "n_chars"]
    metadata = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        *dimensions,
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    return assign_hilbert_shards(metadata, dimensions, shards=8).select(
        "document.doc_id",
        "document.size",
        "document.text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base rules and its language and source thresholds."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = apply_quality_rules(read_table(spark, sf_dir, "documents"))
    return evaluated.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("reasons"),
    )


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to Arrow token files, read them back, and return each document's offset and checksum."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, sf_dir, "documents"),
        path,
        get_tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, and list every piece with its checksum."""
    sequences = pack_documents(
        read_table(spark, sf_dir, "documents"),
        get_tokenizer_path("word_bpe_49k.json"),
        end_id=1,
    )
    return renumber_sequences(explode_pieces(sequences).drop("token_ids"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing the site template and other boilerplate."""
    texts = extract_main_text(read_table(spark, sf_dir, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        "n_template_blocks",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on a 90% split of the corpus."""
    documents = read_table(spark, sf_dir, "documents")
    model = train_language_model(documents.where(~_is_held_out()), with_scores=True)
    held_out_scores = score_documents(documents.where(_is_held_out()), model)
    return model.training_scores.unionByName(held_out_scores).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 10).eqNullSafe(0)
