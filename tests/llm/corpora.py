"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import create_df

DOCS_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    key row block shard salt place bucket rate copies copy fingerprint tokens template signature
    spans kept held_out label host wrapper section part v words n_tokens domain""".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def generate_text(seed: object, num_words: int, alphabet: str = "aeinorst") -> str:
    """Generate sentences of random words, with a few sentences per line."""
    rng, tokens = random.Random(str(seed)), []
    for position in range(1, num_words + 1):
        word = "".join(rng.choices(alphabet, k=rng.choice([2, 2, 3, 4, 6, 8])))
        is_sentence_end = rng.random() < 0.1 or position == num_words
        tokens.append(word + (rng.choice([". ", ".\n"]) if is_sentence_end else " "))
    return "".join(tokens).rstrip()


def make_edge_case_docs() -> list[tuple]:
    """Build documents with nulls, blanks, duplicate rows and ids, unusual characters and long texts."""
    duplicate_row = (6, generate_text("twice", 50))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "One"),
        (5, "ÉCOLE İstanbul straße\u00a0nbsp\u2028line \x00 \x1c 😀 漢字\r\n  Two  "),
        duplicate_row,
        duplicate_row,
        (6, generate_text("same id", 50)),
        (None, generate_text("no id", 50)),
        (None, None),
        (-8, generate_text("long", 30_000)),
        (2**62, "x" * 300_000),
    ]


def create_docs_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    docs = create_df(spark, rows, schema)
    extra_columns = {
        name: F.lit("mine")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in docs.columns
    }
    return docs.withColumns(extra_columns).repartition(3)


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))
