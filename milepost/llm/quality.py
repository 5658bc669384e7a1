"""Filter documents by their perplexity under a language model trained on trusted text."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.language_model import compute_perplexities, train_language_model
from milepost.llm.tables import doc_id, document_key, text_or_empty
from milepost.operators.bloom import bloom_join
from milepost.operators.skew import lookup_join, salted_join
from milepost.workspace import materialize, scratch_scope


@dataclass(frozen=True)
class QualityConfig:
    """Settings for the perplexity filter.

    A language's threshold is ``headroom`` times the ``quantile`` of its trusted perplexities. One
    in ``calibration_share`` trusted texts is held out from training to measure these without bias.
    The headroom allows for languages with few held-out texts. ``order`` is the n-gram order.
    """

    quantile: float = 0.99
    headroom: float = 1.5
    calibration_share: int = 4
    order: int = 3


def _compute_thresholds(scored: DataFrame, config: QualityConfig) -> DataFrame:
    # Rounding up to 1% steps leaves a few thousand values per language, allowing an exact quantile.
    log_perplexity = F.ceil(F.log("perplexity") * 100) / 100
    held_out_quantile, trusted_quantile = (
        F.percentile(F.when(F.col(flag_column), log_perplexity), config.quantile)
        for flag_column in ("calibrates", "trusted")
    )
    global_quantile = scored.agg(
        F.coalesce(held_out_quantile, trusted_quantile, F.lit(math.inf))
    ).first()[0]
    quantile = F.coalesce(held_out_quantile, F.lit(global_quantile))
    return scored.groupBy("language").agg(
        (config.headroom * F.exp(quantile)).alias("threshold")
    )


def _document_language_key() -> Column:
    return F.struct(document_key().alias("document"), "lang").alias("key")


def _compute_quality_results(
    docs: DataFrame, trusted_ids: DataFrame, config: QualityConfig
) -> DataFrame:
    trusted = materialize(
        trusted_ids.select(doc_id(), F.lit(True).alias("trusted")).distinct()
    )
    keyed_docs = docs.select(
        _document_language_key(),
        doc_id(),
        text_or_empty(),
        F.struct("lang").alias("language"),
    )
    # Split by content hash so that duplicates cannot leak between training and calibration.
    is_held_out = F.pmod("key.document.content", F.lit(config.calibration_share)) == 0
    training_docs = bloom_join(
        keyed_docs.where(~is_held_out), trusted, "doc_id", "left_semi"
    )
    perplexities = compute_perplexities(
        keyed_docs.select("key", "text"),
        train_language_model(training_docs, config.order),
    )

    metadata = bloom_join(
        materialize(keyed_docs.drop("text")), trusted, "doc_id", "left"
    )
    scored = materialize(
        salted_join(metadata, perplexities, ["key"]).withColumns(
            {
                "perplexity": F.when(F.col("n_words") > 0, F.col("perplexity")),
                "calibrates": F.col("trusted") & is_held_out,
            }
        )
    )
    with_thresholds = lookup_join(
        scored, materialize(_compute_thresholds(scored, config)), ["language"]
    )
    within_threshold = F.coalesce(
        F.col("perplexity") <= F.col("threshold"), F.lit(False)
    )
    columns = ["key", "doc_id", "language.lang", "n_words", "perplexity", "threshold"]
    return with_thresholds.select(*columns, within_threshold.alias("keep"))


def evaluate_quality(
    docs: DataFrame, trusted_ids: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return ``doc_id, lang, n_words, perplexity, threshold, keep`` for every row of ``docs``.

    Documents whose ``doc_id`` is in ``trusted_ids`` are used to train an interpolated modified
    Kneser-Ney model and to calibrate a threshold per ``lang``. A document is kept if its perplexity
    is at or below that threshold.

    Null, empty or blank texts have null perplexity and are not kept. A null language forms its own
    group. A language with no held-out trusted texts uses the quantile across all languages. If no
    language has any, the training texts are used instead, which gives a strict threshold. Only when
    there is no trusted text at all is every document with words kept.

    Each text is scored independently and without truncation, including duplicate rows and rows with
    a shared or null id. Other columns are ignored. Empty input produces empty output.
    """
    with scratch_scope(docs.sparkSession) as keep:
        return keep(_compute_quality_results(docs, trusted_ids, config).drop("key"))


def filter_by_quality(
    docs: DataFrame, trusted_ids: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their original columns."""
    with scratch_scope(docs.sparkSession) as keep:
        rejected_keys = keep(
            _compute_quality_results(docs, trusted_ids, config)
            .where("NOT keep")
            .select("key")
        )
    keyed_docs = docs.select(_document_language_key(), F.struct("*").alias("row"))
    return bloom_join(keyed_docs, rejected_keys, "key", "left_anti").select("row.*")
