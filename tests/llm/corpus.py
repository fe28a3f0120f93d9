"""Small test corpora. All text is synthetic."""

import os
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi ne ru sa ti vo ber dan fel gus hin jor é ß".split()
VOCABULARY = [
    a + b + c for a in SYLLABLES for b in SYLLABLES for c in ("", *SYLLABLES[:6])
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "one",
    "  ONE\n",
    "two words",
    "no\N{NO-BREAK SPACE}break\x1cor\x85next line",
    "nul\0 inside 🙂 é é 中文 İ",
    "a a a a a a a a",
    "line\nline\n\n \n \nline\r\nline ",
]

# Column names that the operators use internally, plus some that require quoting.
COLLIDING_NAMES = [
    *(
        "key",
        "words",
        "lines",
        "windows",
        "counts",
        "label",
        "lot",
        "path",
        "tokens",
        "rest",
    ),
    *(
        "spans",
        "after",
        "node",
        "digest",
        "size",
        "count",
        "anchor",
        "own:key",
        "a.b",
        "b`q",
    ),
]


def prose(seed: object, length: int = 120) -> str:
    """Generate sentences with the Zipf-like word frequencies of natural text."""
    rng = random.Random(str(seed))
    words = rng.choices(
        VOCABULARY, [1 / (rank + 8) for rank in range(len(VOCABULARY))], k=length
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def make_unique_words(prefix: str, count: int, start: int = 0) -> list[str]:
    """Generate numbered words that do not occur elsewhere in the corpus."""
    return [f"{prefix}{i}" for i in range(start, start + count)]


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    arrow_types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    fields = {
        name: arrow_types[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    table = pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )
    return spark.createDataFrame(table)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_dataframe(spark, rows, "doc_id long, text string")


def make_edge_case_rows() -> list[tuple]:
    """Return the edge-case texts, a duplicate row, an ID with two texts, and rows with null IDs."""
    duplicate_id_rows = [
        (90, prose(90)),
        (90, prose(90)),
        (91, prose(91)),
        (91, prose(92)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *duplicate_id_rows,
        (None, prose(93)),
        (None, None),
    ]


def add_clashing_columns(docs: DataFrame, *output_cols: str) -> DataFrame:
    """Add a column for each of ``COLLIDING_NAMES`` and ``output_cols``, set to its own name."""
    return docs.select(
        "*", *(lit(name).alias(name) for name in (*COLLIDING_NAMES, *output_cols))
    )


def assert_clashing_columns_preserved(rows: Sequence) -> None:
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_NAMES)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def list_staged_tables(spark: SparkSession) -> set[Path]:
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("scratch-*/rows"))


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
