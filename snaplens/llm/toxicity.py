"""Toxicity classifier that is robust to obfuscated spelling: it deobfuscates each text, then scores its cues.

A *cue* is a word or word-prefix feature; prefixes cover inflections and compounds. Cue weights are non-negative,
so a few abusive words contribute as much in a long document as in a short comment.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplens.llm.arrays import (
    group_sums,
    to_list_array,
    unpack_list_array,
    offsets_to_group_ids,
    run_start_mask,
    sigmoid,
)
from snaplens.llm.batches import (
    iter_chunks,
    apply_chunked_udf,
    to_struct_array,
    whole_text,
)
from snaplens.llm.deobfuscation import Deobfuscator, fit_deobfuscator, deobfuscate_text
from snaplens.llm.labelled import sample_labelled_documents, with_prediction
from snaplens.llm.words import BYTE_MASKS, WordSpans, is_alphanumeric
from snaplens.sources.scratch import Scratch, as_table

_STEM_BYTES = (4, 5, 6, 7, 8)
# Prior probability of toxicity. It is low so that nothing is rejected when there are no labelled examples.
_PRIOR = 0.05
# L2 regularisation: the prior standard deviation of a weight is its cue's lift divided by this value.
_SHRINKAGE = 0.4


def extract_cues(deobfuscated: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 64-bit cue id of every cue occurrence."""
    words = WordSpans(deobfuscated, is_alphanumeric)
    word_text_idx = offsets_to_group_ids(words.offsets)
    prefixes = words.heads()
    text_indices = [word_text_idx]
    cues = [words.hashes()]
    for stem_length in _STEM_BYTES:
        eligible_idx = np.flatnonzero(words.lengths >= stem_length)
        text_indices.append(word_text_idx[eligible_idx])
        cues.append(prefixes[eligible_idx] & BYTE_MASKS[stem_length])
    return np.concatenate(text_indices), np.concatenate(cues).view(np.int64)


def build_cue_matrix(
    deobfuscated: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a text-by-cue CSR matrix as row offsets, column indices and log2(1 + count) values."""
    text_indices, cues = extract_cues(deobfuscated)
    columns = pc.index_in(cues, value_set=pa.array(vocabulary)).fill_null(-1).to_numpy()
    packed_keys, counts = np.unique(
        text_indices[columns >= 0] << 32 | columns[columns >= 0], return_counts=True
    )
    return (
        np.searchsorted(packed_keys >> 32, np.arange(len(deobfuscated) + 1)),
        packed_keys & 0xFFFFFFFF,
        np.log2(1 + counts),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A deobfuscator and a logistic regression model over cue features."""

    restorer: Deobfuscator
    cues: np.ndarray
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        offsets, columns, values = build_cue_matrix(
            self.restorer.restore(texts), self.cues
        )
        return pa.array(
            sigmoid(
                self.intercept + group_sums(self.weights[columns] * values, offsets)
            )
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 20_000,
    max_cues: int = 2_000,
    min_evidence: float = 6.0,
) -> ToxicityModel:
    """Fit the deobfuscator's character model on all documents and the classifier on up to `max_rows` labelled ones.

    A cue is a candidate feature if the log-likelihood ratio for its texts being more toxic than the base rate is at
    least `min_evidence`. The top `max_cues` candidates are fitted jointly. Texts are deduplicated, and null text is
    treated as empty. With no documents or labels, the model classifies nothing as toxic.
    """
    deobfuscator = fit_deobfuscator(docs)
    with Scratch():
        deduplicated_df = (
            sample_labelled_documents(docs, labels, label_col, max_rows)
            .groupBy("example", "text")
            .agg(F.avg("target"))
        )
        sample_df = as_table(
            deobfuscate_text(deduplicated_df, deobfuscator)
            .drop("text")
            .toDF("example", "target", "restored")
        )
        total_count, toxic_count = sample_df.agg(F.count("*"), F.sum("target")).first()
        base_rate = ((toxic_count or 0) + _PRIOR) / (total_count + 1)
        candidates_df = _cue_evidence(sample_df, base_rate).where(
            F.col("evidence") >= min_evidence
        )
        top_cues = (
            candidates_df.orderBy(F.desc("evidence"), "cue").limit(max_cues).toArrow()
        )
        cues = top_cues["cue"].to_numpy()

        def extract_features(deobfuscated: pa.Array) -> pa.Array:
            offsets, columns, values = build_cue_matrix(deobfuscated, cues)
            return to_struct_array(
                columns=to_list_array(offsets, columns),
                values=to_list_array(offsets, values),
            )

        features = apply_chunked_udf(
            extract_features,
            "columns array<bigint>, values array<double>",
            F.col("restored"),
        )
        features_df = sample_df.withColumn("found", features).select(
            "example", "target", "found.*"
        )
        examples = features_df.orderBy("example").limit(max_rows).toArrow()

    weights, intercept = _fit_cue_weights(
        examples, top_cues["lift"].to_numpy(), np.log(base_rate / (1 - base_rate))
    )
    return ToxicityModel(
        deobfuscator, cues[weights > 0], weights[weights > 0], intercept
    )


def _cue_evidence(sample_df: DataFrame, base_rate: float) -> DataFrame:
    """Return cues more toxic than the base rate, with their log-odds `lift` and log-likelihood ratio (`evidence`)."""

    def count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            text_indices, cues = extract_cues(chunk["restored"])
            unique_cues, columns = np.unique(cues, return_inverse=True)
            packed_keys = np.sort(columns << 32 | text_indices)
            packed_keys = packed_keys[run_start_mask(packed_keys)]
            toxic_counts = np.bincount(
                packed_keys >> 32, chunk["target"].to_numpy()[packed_keys & 0xFFFFFFFF]
            ).astype(np.float64)
            yield pa.record_batch(
                {
                    "cue": unique_cues,
                    "texts": np.bincount(packed_keys >> 32),
                    "toxic": toxic_counts,
                }
            )

    counts_df = (
        sample_df.select("restored", "target")
        .mapInArrow(count_cues, "cue bigint, texts bigint, toxic double")
        .groupBy("cue")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    )
    text_count = F.col("texts")
    toxic_count = F.col("toxic")

    def llr_term(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (text_count * expected_rate))
        ).otherwise(0)

    lift = F.log(
        (toxic_count + base_rate)
        / (text_count - toxic_count + 1 - base_rate)
        * ((1 - base_rate) / base_rate)
    )
    evidence = llr_term(toxic_count, base_rate) + llr_term(
        text_count - toxic_count, 1 - base_rate
    )
    return counts_df.select(
        "cue", lift.alias("lift"), evidence.alias("evidence")
    ).where("lift > 0")


def _fit_cue_weights(
    examples: pa.Table,
    lifts: np.ndarray,
    base_log_odds: float,
    num_iterations: int = 40,
) -> tuple[np.ndarray, float]:
    """Fit a non-negative logistic regression by coordinate descent. Low-lift cues get a larger L2 penalty."""
    targets = examples["target"].to_numpy()
    columns, offsets = unpack_list_array(examples["columns"].combine_chunks())
    cue_order = np.argsort(columns, kind="stable")
    split_points = np.searchsorted(columns[cue_order], np.arange(1, len(lifts)))
    rows_by_cue = np.split(offsets_to_group_ids(offsets)[cue_order], split_points)
    values_by_cue = np.split(
        unpack_list_array(examples["values"].combine_chunks())[0][cue_order],
        split_points,
    )

    penalties = (_SHRINKAGE / lifts) ** 2
    weights = np.zeros(len(lifts))
    intercept = base_log_odds
    log_odds = np.full(len(targets), base_log_odds)
    for iteration in range(num_iterations):
        # Most weights quickly converge to 0, so only revisit those on every fifth iteration.
        for cue_idx in np.flatnonzero(weights) if iteration % 5 else range(len(lifts)):
            rows = rows_by_cue[cue_idx]
            values = values_by_cue[cue_idx]
            predicted = sigmoid(log_odds[rows])
            gradient = (
                values @ (targets[rows] - predicted)
                - penalties[cue_idx] * weights[cue_idx]
            )
            curvature = values**2 @ (predicted * (1 - predicted)) + penalties[cue_idx]
            step = max(min(gradient / curvature, 1), -1, -weights[cue_idx])
            weights[cue_idx] += step
            log_odds[rows] += step * values
        predicted = sigmoid(log_odds)
        step = np.clip(
            (targets - predicted).sum() / ((predicted * (1 - predicted)).sum() + 1),
            -1,
            1,
        )
        intercept += step
        log_odds += step
    return weights, float(intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score`, the probability that the full text is toxic, and `predicted`, which is 1 if `score >= threshold`.

    Rows are scored independently, without a shuffle. Null or empty text has no cues and gets the minimum score.
    Existing columns with these two names are replaced and all others are preserved. Empty input gives empty output.
    """
    return with_prediction(
        docs,
        apply_chunked_udf(model.probabilities, "double", whole_text("text")),
        threshold,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that `score_toxicity` would classify as toxic, leaving the schema unchanged."""
    return docs.where(
        apply_chunked_udf(model.probabilities, "double", whole_text("text")) < threshold
    )
