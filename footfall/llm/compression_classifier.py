"""Score text quality by comparing compressed sizes under high- and low-quality dictionaries."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, octet_length, pmod, xxhash64

from footfall.llm.documents import sample_labelled_documents
from footfall.llm.runtime import apply_text_udf, materialize

# Compress in blocks. Otherwise a long text would back-reference itself instead of the dictionary.
BLOCK_BYTES = 512
LEVEL = 3

# Smooth each margin with this many bytes of typical text, since short texts are weak evidence.
PRIOR_BYTES = 100

# One in this many examples is held out of dictionary training and used for calibration.
CALIBRATION_STRIDE = 3

# Weight of the uncalibrated margin in the score, used to break ties introduced by calibration.
TIE_BREAK = 0.01

# Dictionary training needs about this many blocks. Smaller samples are used as a raw dictionary.
MIN_TRAINING_BLOCKS = 16


def _blocks(text: bytes) -> list[bytes]:
    """Split the text into evenly sized blocks of at most ``BLOCK_BYTES``."""
    count = -(-len(text) // BLOCK_BYTES)
    return [
        text[len(text) * i // count : len(text) * (i + 1) // count]
        for i in range(count)
    ]


@dataclass(frozen=True)
class Dictionaries:
    bad: bytes
    good: bytes

    def bytes_saved(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's compressed size using ``bad`` minus its size using ``good``."""
        compress_bad, compress_good = (
            zstandard.ZstdCompressor(
                LEVEL, zstandard.ZstdCompressionDict(content), write_dict_id=False
            ).compress
            for content in (self.bad, self.good)
        )
        return np.array(
            [
                sum(len(compress_bad(b)) - len(compress_good(b)) for b in _blocks(t))
                for t in texts
            ],
            float,
        )


@dataclass(frozen=True)
class CompressionClassifier:
    """Compression dictionaries and a monotonic calibration curve from margins to probabilities."""

    dictionaries: Dictionaries
    typical_margin: float
    margins: Sequence[float]
    probabilities: Sequence[float]

    def scores(self, texts: Sequence[bytes]) -> pa.Array:
        sizes = np.array([len(text) for text in texts])
        margins = _compute_margins(
            self.dictionaries.bytes_saved(texts), sizes, self.typical_margin
        )
        calibrated = np.interp(margins, self.margins, self.probabilities)
        return pa.array(
            (1 - TIE_BREAK) * calibrated + TIE_BREAK * (np.tanh(margins) + 1) / 2
        )


def _compute_margins(
    bytes_saved: np.ndarray, sizes: np.ndarray, prior_margin: float
) -> np.ndarray:
    """Return the bytes saved per input byte, smoothed towards ``prior_margin``."""
    return (bytes_saved + prior_margin * PRIOR_BYTES) / (sizes + PRIOR_BYTES)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 20_000,
    max_blocks: int = 8_000,
    dictionary_bytes: int = 16 * 1024,
) -> CompressionClassifier:
    """Fit the classifier on at most ``max_examples`` labelled documents.

    Two thirds of the examples train the dictionaries, using up to ``max_blocks`` blocks per label
    sampled from anywhere in their texts. The rest calibrate the score with isotonic regression.
    If either label has no text, every score is roughly the positive rate, or 0.5 with no examples.
    """
    examples = materialize(sample_labelled_documents(docs, labels, label, max_examples))
    is_holdout = pmod("lot", lit(CALIBRATION_STRIDE)) == 0
    dictionaries = _fit_dictionaries(
        examples.filter(~is_holdout), max_blocks, dictionary_bytes
    )

    saved = apply_text_udf(
        docs, lambda texts: pa.array(dictionaries.bytes_saved(texts)), "double"
    )
    rows = (
        examples.filter(is_holdout)
        .select(saved, octet_length("text"), "label")
        .collect()
    )
    if not rows:
        return CompressionClassifier(dictionaries, 0.0, [0.0], [0.5])
    bytes_saved, sizes, targets = np.array(rows, float).T
    median_margin = float(np.median(bytes_saved / np.maximum(sizes, 1)))
    curve = fit_isotonic_curve(
        _compute_margins(bytes_saved, sizes, median_margin), targets
    )
    return CompressionClassifier(dictionaries, median_margin, *curve)


def _fit_dictionaries(examples: DataFrame, max_blocks: int, size: int) -> Dictionaries:
    block_col = apply_text_udf(
        examples,
        lambda texts: pa.array(map(_blocks, texts), pa.list_(pa.binary())),
        "array<binary>",
    )
    samples = []
    for label in (0, 1):
        blocks = examples.filter(col("label") == label).select(
            explode(block_col).alias("block")
        )
        sampled_blocks = blocks.distinct().orderBy(xxhash64("block")).limit(max_blocks)
        samples.append([bytes(row.block) for row in sampled_blocks.collect()])

    # Use the same size for both dictionaries, or the larger one would compress any text better.
    sample_bytes = min(sum(map(len, blocks)) for blocks in samples)
    if sample_bytes < MIN_TRAINING_BLOCKS * BLOCK_BYTES:
        return Dictionaries(*(b"".join(blocks)[:sample_bytes] for blocks in samples))
    trained = (
        zstandard.train_dictionary(
            min(size, sample_bytes // 2), blocks, k=200, d=6, level=LEVEL
        )
        for blocks in samples
    )
    return Dictionaries(*(dictionary.as_bytes() for dictionary in trained))


def fit_isotonic_curve(
    values: np.ndarray, targets: np.ndarray
) -> tuple[list[float], list[float]]:
    """Fit an isotonic regression (pool adjacent violators) and return its breakpoints' x and y."""
    unique_values, inverse, counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    steps: list[tuple[float, float, float, int]] = []
    for upper, total, count in zip(
        unique_values, np.bincount(inverse, targets), counts
    ):
        lower = upper
        while steps and steps[-1][2] * count >= total * steps[-1][3]:
            lower, _, prev_total, prev_count = steps.pop()
            total, count = total + prev_total, count + prev_count
        steps.append((lower, upper, total, count))
    breakpoints = {
        float(x): float(total / count)
        for *bounds, total, count in steps
        for x in bounds
    }
    return list(breakpoints), list(breakpoints.values())


def score_quality(docs: DataFrame, classifier: CompressionClassifier) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, without a shuffle.

    Null or empty text carries no signal, so it gets the score of a typical example.
    """
    return docs.withColumn("score", apply_text_udf(docs, classifier.scores, "double"))
