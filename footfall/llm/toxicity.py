"""Toxicity scores from a factorization machine over hashed terms.

Each term has a linear weight and a short vector of latent factors. Their dot products let the model
learn that two terms, such as an insult and the name of a group, are toxic only in combination.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    when,
)
from xxhash import xxh32_intdigest

from footfall.llm.documents import sample_labelled_documents
from footfall.llm.factorization import FactorizationMachine, fit_factorization_machine
from footfall.llm.hashing import list_array
from footfall.llm.runtime import apply_text_udf, materialize

# A word's prefix of this length is also a term, so that unseen inflections are recognised.
STEM_LENGTH = 4

# Fraction of the model's terms selected by frequency in toxic text rather than by association with
# the label. These terms only matter in pairwise interactions.
CONTEXT_TERM_FRACTION = 0.25

_LETTERS = re.compile(r"\w+")


def term_hashes(text: bytes) -> np.ndarray:
    """Return 32-bit hashes of the distinct lowercased words and stems in a text."""
    terms = set(_LETTERS.findall(text.decode(errors="replace").lower()))
    terms.update(
        [word[:STEM_LENGTH] + "-" for word in terms if len(word) > STEM_LENGTH]
    )
    return np.fromiter(
        map(xxh32_intdigest, map(str.encode, terms)), np.int64, len(terms)
    )


def _term_presence_matrix(
    terms: np.ndarray, documents: Sequence[np.ndarray]
) -> np.ndarray:
    """Build a boolean document-term matrix. ``terms`` must be sorted."""
    presence = np.zeros((len(documents), len(terms)), bool)
    padded = np.append(terms, -1)
    for row, hashes in zip(presence, documents):
        indices = np.searchsorted(terms, hashes)
        row[indices[padded[indices] == hashes]] = True
    return presence


@dataclass(frozen=True)
class ToxicityModel:
    terms: np.ndarray
    machine: FactorizationMachine

    def scores(self, texts: Sequence[bytes]) -> pa.Array:
        presence = _term_presence_matrix(
            self.terms, [term_hashes(text) for text in texts]
        )
        return pa.array(self.machine.probabilities(presence.astype(float)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 20_000,
    max_terms: int = 1_024,
    rank: int = 8,
    steps: int = 500,
) -> ToxicityModel:
    """Fit the model on at most ``max_examples`` labelled documents.

    Spark counts their terms and selects up to ``max_terms``. Only one bit per document and selected
    term is collected to the driver. ``rank`` is the number of factors; with 0 the model is additive.
    If a class is missing, every score is about the fraction of toxic examples, or 0 with none.
    """

    def hash_terms(texts: list[bytes]) -> pa.Array:
        hashes = [term_hashes(text) for text in texts]
        return list_array(
            [len(doc) for doc in hashes], pa.array(np.concatenate(hashes))
        )

    sample = sample_labelled_documents(docs, labels, label, max_examples)
    all_terms = apply_text_udf(docs, hash_terms, "array<long>").alias("terms")
    examples = materialize(sample.select("lot", "label", all_terms))
    terms = _select_terms(examples, max_terms)

    @arrow_udf("binary")
    def pack_bits(hash_lists: pa.Array) -> pa.Array:
        presence = _term_presence_matrix(
            terms, hash_lists.to_numpy(zero_copy_only=False)
        )
        return pa.array(map(bytes, np.packbits(presence, axis=1)), pa.binary())

    rows = sorted(
        set(examples.select("lot", "label", pack_bits("terms").alias("bits")).collect())
    )
    if not rows:
        return ToxicityModel(
            terms, FactorizationMachine(-np.inf, np.zeros(0), np.zeros((0, 0)))
        )
    bits = np.array([np.frombuffer(row.bits, np.uint8) for row in rows])
    presence = np.unpackbits(bits, axis=1, count=len(terms))
    targets = np.array([row.label for row in rows])
    return ToxicityModel(
        terms, fit_factorization_machine(presence, targets, rank, steps)
    )


def _select_terms(examples: DataFrame, limit: int) -> np.ndarray:
    """Select the most informative terms by G-test, plus the most frequent terms in toxic text."""
    total, total_toxic = examples.agg(count("*"), count_if(col("label") == 1)).first()
    n_docs, n_toxic = col("seen"), col("toxic")
    counts = (
        examples.select("label", explode("terms").alias("term"))
        .groupBy("term")
        .agg(count("*").alias("seen"), F.sum("label").alias("toxic"))
        .filter(n_docs > 1)
    )
    score = _log_likelihood(n_toxic, n_docs) + _log_likelihood(
        total_toxic - n_toxic, total - n_docs
    )
    n_context_terms = int(limit * CONTEXT_TERM_FRACTION)
    informative = counts.orderBy(score.desc(), "term").limit(limit - n_context_terms)
    common = counts.orderBy(n_toxic.desc(), n_docs, "term").limit(n_context_terms)
    return np.unique(
        np.array([row.term for row in informative.union(common).collect()], np.int64)
    )


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the Bernoulli log-likelihood at the maximum-likelihood success rate."""
    parts = (
        when(n > 0, n * log(n / trials)).otherwise(0)
        for n in (successes, trials - successes)
    )
    return sum(parts, lit(0))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, without a shuffle.

    Each term counts once regardless of position, so a long text does not dilute an insult. A null
    or empty text is scored from the bias alone.
    """
    return docs.withColumn("score", apply_text_udf(docs, model.scores, "double"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the documents that score below the threshold, unchanged."""
    return docs.filter(apply_text_udf(docs, model.scores, "double") < threshold)
