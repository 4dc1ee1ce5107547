"""Column expressions and joins shared by the corpus operators. None of them uses Python UDFs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.operators.joins import salted_join
from candlewick.runtime import materialized

# Word delimiters, for use in a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
BROADCAST_BYTES = 32 << 20


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE_CHARS}]+"), 0)


def row_key(id_column: str = "doc_id") -> Column:
    """Build a composite key (id, text hash) to distinguish rows with null or duplicate ids."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64("text").alias("text_hash"))


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Add a ``key`` and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key().alias("key"), F.struct("*").alias("row"))


def lookup_join(
    many: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Use a broadcast join if ``few`` fits within ``broadcast_bytes``, otherwise a salted join."""
    lookup = materialized(few)
    if _estimate_size_bytes(lookup) <= broadcast_bytes:
        return many.join(F.broadcast(lookup), list(keys), how)
    return salted_join(many, lookup, keys, spread_by, how)


def anti_join_keys(
    docs: DataFrame, keys: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Drop rows matching ``keys``. Texts are shuffled only if keys exceed ``broadcast_bytes``."""
    excluded_keys = materialized(keys.select("key").distinct())
    if _estimate_size_bytes(excluded_keys) <= broadcast_bytes:
        excluded_keys = F.broadcast(excluded_keys)
    return with_row_keys(docs).join(excluded_keys, "key", "left_anti").select("row.*")


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_column: str, max_docs: int
) -> DataFrame:
    """Sample up to ``max_docs`` labelled ids by hash and return their ``row`` and ``label``.

    Null ids and labels are ignored. If an id has multiple labels, the minimum is used.
    """
    valid_labels = labels.select("doc_id", F.col(label_column).alias("label")).dropna()
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.min("label").alias("label"))
    sampled_labels = deduped_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_docs
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return rows.join(F.broadcast(sampled_labels), "doc_id").select("row", "label")


def _estimate_size_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
