"""An interpretable quality classifier: an additive model of lookup tables over text statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.llm.additive_model import (
    AdditiveModel,
    BoostingSettings,
    fit_additive_model,
)
from snaplens.llm.arrays import (
    distinct_per_group,
    group_sums,
    to_list_array,
    unpack_list_array,
    mix64,
    offsets_to_group_ids,
    concat_ranges,
    sigmoid,
)
from snaplens.llm.batches import apply_chunked_udf, whole_text
from snaplens.llm.labelled import sample_labelled_documents, with_prediction
from snaplens.llm.words import WordSpans, is_alphanumeric

# Each byte class gives one feature: the fraction of a text's bytes in that class.
_BYTE_CLASSES = {
    "lower_case_share": range(ord("a"), ord("z") + 1),
    "upper_case_share": range(ord("A"), ord("Z") + 1),
    "digit_share": b"0123456789",
    "white_space_share": b" \t\n\v\f\r",
    "punctuation_share": b".,;:'\"()-",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii_share": range(0x80, 0x100),
}

FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "symbol_led_word_share",
    "symbol_ended_word_share",
    "distinct_word_share",
    "stutter_share",
    "repeated_pair_share",
    "log_words_per_line",
    "sentence_line_share",
    "repeated_line_share",
)

# Prior probability that a text is high quality, set so that nothing is rejected when there are no labels.
_PRIOR = 0.9
# Repetition is measured within windows of this many words or lines, since any long enough text repeats itself.
_STRETCH = 50


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text, computed over the full text. All features are 0 for an empty text."""
    words = WordSpans(pc.ascii_lower(texts))
    lines = WordSpans(texts, lambda data: (data != 0x0A) & (data != 0x0D))
    bin_indices = offsets_to_group_ids(lines.bounds) * 256 + lines.data
    byte_counts = np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)
    byte_shares = byte_counts / np.maximum(np.diff(lines.bounds), 1)[:, None]
    word_count = np.diff(words.offsets)
    line_count = np.diff(lines.offsets)

    def mean_per_text(values: np.ndarray, spans: WordSpans) -> np.ndarray:
        return group_sums(values, spans.offsets) / np.maximum(np.diff(spans.offsets), 1)

    def duplicate_ratio(hashes: np.ndarray, spans: WordSpans) -> np.ndarray:
        count = np.diff(spans.offsets)
        windowed_hashes = hashes + (concat_ranges(0, count) // _STRETCH).view(np.uint64)
        return (
            count - np.diff(distinct_per_group(windowed_hashes, spans.offsets)[1])
        ) / np.maximum(count, 1)

    word_hashes = words.hashes()
    previous_hashes = np.roll(word_hashes, 1) * (concat_ranges(0, word_count) > 0)
    features = {
        **{
            name: byte_shares[:, list(byte_values)].sum(axis=1)
            for name, byte_values in _BYTE_CLASSES.items()
        },
        "byte_entropy": -(
            byte_shares * np.log2(np.where(byte_counts, byte_shares, 1))
        ).sum(axis=1),
        "log_words": np.log1p(word_count),
        "mean_word_bytes": mean_per_text(words.lengths, words),
        "short_word_share": mean_per_text(
            (words.lengths > 1) & (words.lengths < 4), words
        ),
        "long_word_share": mean_per_text(words.lengths > 20, words),
        "symbol_led_word_share": mean_per_text(
            ~is_alphanumeric(words.data[words.starts]), words
        ),
        "symbol_ended_word_share": mean_per_text(
            ~is_alphanumeric(words.data[np.maximum(words.ends - 2, words.starts)]),
            words,
        ),
        "distinct_word_share": np.where(
            word_count, 1 - duplicate_ratio(word_hashes, words), 0
        ),
        "stutter_share": mean_per_text(word_hashes == previous_hashes, words),
        "repeated_pair_share": duplicate_ratio(
            mix64(previous_hashes) + word_hashes, words
        ),
        "log_words_per_line": np.log1p(word_count / np.maximum(line_count, 1)),
        "sentence_line_share": mean_per_text(
            np.isin(lines.data[lines.ends - 1], list(b'.?!"')), lines
        ),
        "repeated_line_share": duplicate_ratio(lines.hashes(), lines),
    }
    return np.column_stack([features[name] for name in FEATURES])


@dataclass(frozen=True)
class QualityModel:
    """An additive model over `FEATURES`."""

    additive: AdditiveModel

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality."""
        return pa.array(sigmoid(self.additive.log_odds(extract_text_features(texts))))

    def tables(self) -> dict[tuple[str, ...], np.ndarray]:
        """Return each term's lookup table, keyed by its feature names."""
        return {
            tuple(FEATURES[feature] for feature in term.features): term.table
            for term in self.additive.terms
        }


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 40_000,
    settings: BoostingSettings = BoostingSettings(),
) -> QualityModel:
    """Train on up to `max_rows` labelled documents, where label 1 means high quality.

    Features are extracted on the executors, so texts are never collected to the driver. Duplicate texts count once.
    Null texts are treated as empty. With no documents or labels, the model rejects nothing.
    """

    def extract_feature_lists(texts: pa.Array) -> pa.Array:
        return to_list_array(
            np.arange(len(texts) + 1) * len(FEATURES),
            extract_text_features(texts).ravel(),
        )

    examples = (
        sample_labelled_documents(docs, labels, label, max_rows)
        .withColumn(
            "features",
            apply_chunked_udf(extract_feature_lists, "array<double>", F.col("text")),
        )
        .groupBy("example", "features")
        .agg(F.avg("target").alias("target"))
        .orderBy("example")
        .limit(max_rows)
        .toArrow()
    )
    features = unpack_list_array(examples["features"].combine_chunks())[0].reshape(
        -1, len(FEATURES)
    )
    return QualityModel(
        fit_additive_model(features, examples["target"].to_numpy(), _PRIOR, settings)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add `score`, the probability that the full text is high quality, and `predicted`, 1 if `score >= threshold`.

    Rows are scored independently, without a shuffle, and null texts are treated as empty. Existing columns with these
    two names are replaced; others are kept. Duplicate rows get identical scores, and empty input yields an empty result.
    """
    return with_prediction(
        docs,
        apply_chunked_udf(model.probabilities, "double", whole_text("text")),
        threshold,
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Keep the rows that `score_quality` predicts to be high quality, without adding any columns."""
    return docs.where(
        apply_chunked_udf(model.probabilities, "double", whole_text("text"))
        >= threshold
    )
