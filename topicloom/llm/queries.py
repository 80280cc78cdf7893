"""Queries that run each operator on a full table in a data directory, replacing large outputs with digests."""

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    concat_ws,
    crc32,
    flatten,
    inline_outer,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicloom.cluster import map_batches, new_shared_path, ensure_min_partitions
from topicloom.llm import (
    bpe,
    capture_index,
    chat,
    decontamination,
    main_text,
    near_duplicates,
    pii,
    quality,
    suffix_tree,
    toxicity,
    warc,
)
from topicloom.llm.pii_patterns import PII_TYPES
from topicloom.llm.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base PII span counts and digest, plus all its spans as ``kind:start:end``."""
    tagger = pii.train_tagger(
        pii.label_by_patterns(read_table(spark, data_dir, "documents"))
    )
    spans_df = pii.find_personal_data(_read_texts(spark, data_dir), tagger)
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return concat_ws(",", formatted)

    def count_spans(pii_type: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == pii_type))
            .cast("long")
            .alias(f"n_{pii_type}")
        )

    return spans_df.select(
        "doc_id",
        *map(count_spans, PII_TYPES),
        _sha256(format_spans(base_spans)).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded bytes."""
    tokenized_df = bpe.encode_and_decode(
        _read_texts(spark, data_dir), load_multilingual_vocabulary(spark, tokenizer_dir)
    )
    return tokenized_df.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256(concat_ws(",", col("token_ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree and under its root alone. Fold 1 is held out."""
    docs = _read_texts(spark, data_dir)
    is_held_out = _in_fold(1)
    tree = suffix_tree.train_suffix_tree(docs.where(~is_held_out))
    train_tokens = lit(tree.n_tokens).cast("long").alias("train_tokens")
    return suffix_tree.score_texts(docs, tree).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and matched terms. Labels in fold 0 are held out."""
    docs = _read_texts(spark, data_dir)
    is_held_out = _in_fold(0)
    model = toxicity.train_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    scored_df = toxicity.score_toxicity(docs, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "terms"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items, and question and answer overlap."""
    items = decontamination.split_items(read_table(spark, data_dir, "benchmark"))
    return decontamination.flag_contaminated(_read_texts(spark, data_dir), items)


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back and index them. Return each page's record and index position."""
    archive_dir = output_dir or new_shared_path(spark, "archives")
    manifest = warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return capture_index.write_index(warc.read_captures(manifest), archive_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "shard",
        "line",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's page_id, url, extracted article text and text length."""
    texts = main_text.extract_main_text(
        ensure_min_partitions(read_table(spark, data_dir, "pages"))
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it fails the base rules, whether it is kept, and other failed rules."""
    quality_df = quality.assess_quality(read_table(spark, data_dir, "documents"))
    return quality_df.select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", "failed_rules"
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the windows back, and return digests of each conversation's turns and loss text.

    Spark's SHA-256 needs its entire input in one row, so multi-block conversations (and only those) are hashed
    incrementally in Python, one window at a time.
    """

    def parse_window(window: Column) -> Column:
        new_turns = F.filter(
            chat.parse_turns(window["text"]),
            lambda _, index: index >= window["n_repeated"],
        )
        lines = transform(
            new_turns,
            lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n")),
        )
        return struct(
            window["first_turn"].alias("first_turn"),
            lines.alias("lines"),
            concat_ws(
                "", chat.extract_loss_texts(window["text"], window["loss_spans"])
            ).alias("loss"),
            length(window["text"]).alias("n_chars"),
        )

    blocks = chat.format_chat_blocks(turns).withColumn(
        "windows", transform("windows", parse_window)
    )
    all_lines = flatten("windows.lines")
    all_loss = concat_ws("", "windows.loss")
    single_block_df = blocks.where("is_whole").select(
        "conv_id",
        size(all_lines).cast("long").alias("n_turns"),
        _sha256(concat_ws("", all_lines)).alias("turns_sha256"),
        length(all_loss).cast("long").alias("loss_chars"),
        _sha256(all_loss).alias("loss_sha256"),
        aggregate(
            "windows.n_chars", lit(0).cast("long"), lambda total, n: total + n
        ).alias("formatted_chars"),
        size("windows").cast("long").alias("n_windows"),
    )
    if chat.long_conversations(turns).isEmpty():
        return single_block_df
    return single_block_df.union(
        _streamed_digests(blocks.where(~col("is_whole")), single_block_df.schema)
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count, near-duplicate group at 0.85 similarity, and whether it is kept."""
    return near_duplicates.find_near_duplicate_groups(
        _read_texts(spark, data_dir), percent=85
    )


def load_multilingual_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, a URI or local path that defaults to $TOKENIZER_DIR."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocab_uri = (
        vocab_dir if "://" in vocab_dir else f"file://{Path(vocab_dir).resolve()}"
    )
    return bpe.read_vocabulary(spark, f"{vocab_uri}/{RANK_FILE}")


def _streamed_digests(blocks: DataFrame, schema: StructType) -> DataFrame:
    """Compute ``chat_digests`` rows for multi-block conversations. The sort can spill; Python holds only one batch."""
    # Blocks are never empty, but with plain inline Spark adds a non-empty filter that recomputes the window packing.
    windows = blocks.select("conv_id", inline_outer("windows")).select(
        "conv_id",
        "first_turn",
        concat_ws("", "lines").cast("binary").alias("lines"),
        col("loss").cast("binary").alias("loss"),
        size("lines").alias("n_turns"),
        length("loss").alias("loss_chars"),
        col("n_chars").alias("formatted_chars"),
        lit(1).alias("n_windows"),
    )
    arrow_schema = to_arrow_schema(schema)

    def hash_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, conv_windows in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            totals = dict.fromkeys(
                ("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0
            )
            for window in conv_windows:
                turns_hash.update(window["lines"])
                loss_hash.update(window["loss"])
                totals = {name: total + window[name] for name, total in totals.items()}
            row = {
                "conv_id": conv_id,
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
                **totals,
            }
            yield pa.RecordBatch.from_pylist([row], arrow_schema)

    return map_batches(
        windows.repartition("conv_id").sortWithinPartitions("conv_id", "first_turn"),
        hash_conversations,
        schema,
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _in_fold(fold: int) -> Column:
    """Check whether a document is in the given fold (out of five). Documents with a null ID are in no fold."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def _sha256(value: Column) -> Column:
    return sha2(value, 256)
