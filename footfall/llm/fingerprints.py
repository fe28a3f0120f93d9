"""FracMinHash document sketches, implemented with only built-in Spark functions.

A sketch is the sorted array of all shingle hashes below a fixed fraction of the hash range. Its
size scales with the document, so a short text can be detected inside a very long one, and sketches
are merged by union. If a short text has no hash below the threshold, its minimum hash is kept so
that Jaccard similarity can still be estimated. Only sketches with the same settings are comparable.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    arrays_zip,
    coalesce,
    concat,
    conv,
    explode,
    explode_outer,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    xxhash64,
)

from footfall.llm.documents import document_key, let, windows, words
from footfall.operators.joins import join_summary
from footfall.operators.reshape import with_column_computed_once

_MAX_HASH = 2**63 - 1
_HEX_DIGITS = 16


@dataclass(frozen=True)
class Sketcher:
    fraction: float = 1 / 8
    shingle_words: int = 5

    def sketch(self, text: Column | str) -> Column:
        """Compute the sketch of a text, ignoring case and whitespace differences.

        Text shorter than ``shingle_words`` forms a single shingle. Null text has an empty sketch.
        """

        def hash_shingles(all_words: Column) -> Column:
            count = greatest(size(all_words) - self.shingle_words + 1, lit(1))
            shingles = arrays_zip(*windows(all_words, self.shingle_words, count))
            return transform(shingles, lambda x: shiftrightunsigned(xxhash64(x), 1))

        return self._retained(let(words(lower(text)), hash_shingles))

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into the sketch of the union of their shingles."""
        return self._retained(concat(left, right))

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity. Two empty sketches have a similarity of 1.0."""
        overlap = size(array_intersect(left, right))
        return coalesce(try_divide(overlap, size(self.merge(left, right))), lit(1.0))

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of ``query`` contained in ``reference``, regardless of their sizes.

        The result is null if ``query`` has no hash below the threshold.
        """
        sample = F.filter(query, self._is_low)
        return try_divide(size(array_intersect(sample, reference)), size(sample))

    def merge_groups(
        self, docs: DataFrame, group_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return each group's distinct hashes below the threshold.

        The output has one row per ``hash`` because a group's sketch size is unbounded.
        """
        hashes = explode(F.filter(self.sketch("text"), self._is_low)).alias("hash")
        return docs.select(*group_cols, hashes).distinct()

    def containment_in(self, docs: DataFrame, corpus: DataFrame) -> DataFrame:
        """Return each distinct document's ``doc_id`` and its ``containment`` in ``corpus``.

        Containment is null for a document with no hash below the threshold.
        """
        sample = explode_outer(F.filter(self.sketch("text"), self._is_low)).alias(
            "hash"
        )
        lookup = self.merge_groups(corpus).withColumn("known", lit(True))
        return (
            join_summary(
                docs.select(document_key().alias("key"), sample),
                lookup,
                ["hash"],
                "left",
            )
            .groupBy("key")
            .agg(try_divide(F.count("known"), F.count("hash")).alias("containment"))
            .select("key.doc_id", "containment")
        )

    def _is_low(self, value: Column) -> Column:
        return value <= min(int(self.fraction * _MAX_HASH), _MAX_HASH)

    def _retained(self, hashes: Column) -> Column:
        def downsample(values: Column) -> Column:
            sample_with_min = array_append(
                F.filter(values, self._is_low), array_min(values)
            )
            return sort_array(array_distinct(array_compact(sample_with_min)))

        return let(hashes, downsample)


def with_sketches(
    docs: DataFrame, sketcher: Sketcher, **text_cols: Column | str
) -> DataFrame:
    """Add a sketch column for each ``name=text`` argument. Defaults to ``sketch="text"``."""
    for name, text in (text_cols or {"sketch": "text"}).items():
        docs = with_column_computed_once(docs.drop(name), name, sketcher.sketch(text))
    return docs


def to_fingerprint(sketch: Column | str) -> Column:
    """Serialize a sketch as a string with 16 hexadecimal digits per hash."""
    hex_hashes = transform(sketch, lambda value: lpad(F.hex(value), _HEX_DIGITS, "0"))
    return array_join(hex_hashes, "")


def from_fingerprint(fingerprint: Column | str) -> Column:
    hex_hashes = regexp_extract_all(fingerprint, lit("." * _HEX_DIGITS), 0)
    return transform(hex_hashes, lambda value: conv(value, 16, 10).cast("long"))
