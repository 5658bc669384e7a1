"""Run the text operators with standard settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` for a subset
of them (doc_id, quality, toxic), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url,
html). Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.bpe import Vocabulary, encode_documents
from milepost.llm.fill_in_middle import (
    InfillConfig,
    fill_in_middle,
    split_infill_output,
    restore_original_text,
)
from milepost.llm.html_extraction import extract_main_text
from milepost.llm.line_dedup import drop_repeated_lines
from milepost.llm.near_dedup import find_near_duplicate_clusters
from milepost.llm.packing import pack_pieces
from milepost.llm.pieces import split_documents_into_pieces
from milepost.llm.quality import evaluate_quality
from milepost.llm.secret_rules import PATTERN_RULES
from milepost.llm.secret_scan import find_secrets
from milepost.llm.token_matrices import SequenceLayout, write_token_matrices
from milepost.llm.toxicity import score_toxicity, train_toxicity_model
from milepost.llm.vector_search import quantize, top_inner_products
from milepost.operators.bloom import bloom_join
from milepost.operators.skew import spread
from milepost.plans.inputs import table
from milepost.workspace import new_temp_path

SEQUENCE_LENGTH = 2048
TOXICITY_THRESHOLD = 0.3


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(table(spark, data_dir, "documents"))


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def _load_vocabulary(name: str, tokenizer_dir: str | None) -> Vocabulary:
    return Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], f"{name}.json")
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return find_near_duplicate_clusters(documents(spark, data_dir))


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 50, find the top five others by inner product."""
    vectors = table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), quantize("embedding").alias("vector")
    )
    matches = top_inner_products(vectors.where("id % 50 = 0"), vectors, k=5)
    return matches.withColumnRenamed("id", "vec_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels for evaluation."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    texts = documents(spark, data_dir).select("doc_id", "text")
    labels = (
        table(spark, data_dir, "labels").where(~is_held_out).select("doc_id", "toxic")
    )
    model = train_toxicity_model(bloom_join(texts, labels, "doc_id"))
    return score_toxicity(texts, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and pass flag, training on those labelled high quality."""
    return evaluate_quality(
        documents(spark, data_dir), read_trusted_ids(spark, data_dir)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern-rule matches."""

    def filter_by_kind(kinds: Sequence[str]) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    kinds = [rule.kind for rule in PATTERN_RULES]
    return find_secrets(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *[
            F.array_size(filter_by_kind([kind])).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_by_kind(kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def plan_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign document pieces to sequences and checksum their token ids. The end-of-text id is 0."""
    vocabulary = _load_vocabulary("word_bpe_49k", tokenizer_dir)
    pieces = split_documents_into_pieces(docs, vocabulary, SEQUENCE_LENGTH, end_id=0)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run :func:`plan_sequences` on all documents."""
    return plan_sequences(documents(spark, data_dir), tokenizer_dir)


def training_matrices(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as packed token id matrices and read the sequences back."""
    vocabulary = _load_vocabulary("byte_bpe_50k", tokenizer_dir)
    end_id = vocabulary.special_ids["<|endoftext|>"]
    path = new_temp_path(spark, "matrices")
    layout = SequenceLayout(SEQUENCE_LENGTH, end_id=end_id, pad_id=end_id)
    write_token_matrices(table(spark, data_dir, "documents"), vocabulary, path, layout)
    return spark.read.parquet(path)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = _load_vocabulary("byte_bpe_50k", tokenizer_dir)
    texts = documents(spark, data_dir).select("doc_id", "text")
    return encode_documents(texts, vocabulary, decoded=True).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that are near duplicates of an earlier line, within or across documents."""
    return drop_repeated_lines(documents(spark, data_dir).select("doc_id", "text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    extracted = extract_main_text(spread(table(spark, data_dir, "pages")))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def infill_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply line-level fill-in-the-middle and return digests of the output and restored text."""
    config = InfillConfig(seed=7)
    output = F.col("output")
    form = F.col("form")
    parts = split_infill_output(output, form, config)
    return fill_in_middle(documents(spark, data_dir), config).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        *[
            F.length(parts[part]).cast("long").alias(f"{part}_chars")
            for part in ("prefix", "middle")
        ],
        F.sha2(output, 256).alias("output_sha256"),
        F.sha2(restore_original_text(output, form, config), 256).alias(
            "restored_sha256"
        ),
    )
