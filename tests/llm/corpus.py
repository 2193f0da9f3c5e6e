"""Small test corpora. All text defined here is synthetic."""

import os
import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "ri", "so", "ve"],
    "bb": ["sch", "ung", "ber", "zü", "ach", "ent", "öf", "wir"],
    "cc": ["да", "не", "ко", "ст", "ра", "ли", "жу", "мо"],
}
# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    """key row count size words lines line place tokens fields spans score guess host
    rate uniform pos col copy shuffle_key text_key candidate found first part kept _words a.b
    `""".split()
)


def generate_text(seed, num_words=60, language="aa"):
    """Generate deterministic pseudo-random text; different seeds share no passages."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_words(text, *positions):
    """Replace the words at the given positions with words that occur nowhere else."""
    suffix = "x".join(map(str, positions))
    return " ".join(
        f"{w}x{suffix}" if i in positions else w for i, w in enumerate(text.split(" "))
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "", "", 0),
    (3, " \t\r\n\x0b\x0c", "aa", "s"),
    (None, generate_text(1), "aa", "s"),
    (None, generate_text(2), None, None),
    (4, generate_text(3), "aa", "s"),
    (4, generate_text(3), "aa", "s"),
    (4, generate_text(4, language="bb"), "bb", "t"),
    (-5, "🧬 é\N{NO-BREAK SPACE}İ \x00 ß\N{LINE SEPARATOR}", "bb", "t"),
    (2**63 - 1, "\n".join(generate_text(n, 40) for n in range(100, 1_100)), "aa", "s"),
    (6, "z" * 300_000, "aa", "s"),
    (7, "12 345", "aa", "t"),
]


def make_documents_df(spark, rows):
    """Build a DataFrame with DOCUMENTS_SCHEMA; a bare text value gets its index as doc_id."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df):
    return df.select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def get_test_data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


def read_test_rows(table):
    return pq.read_table(f"{get_test_data_dir()}/{table}.parquet").to_pylist()


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|MapInArrow", plan))


def get_vocabulary_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)
