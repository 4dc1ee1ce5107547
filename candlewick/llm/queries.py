"""Predefined queries over the corpus tables in a data directory, using default settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.crf import ChainCrf
from candlewick.llm.decontamination import flag_contaminated
from candlewick.llm.language_model import score_documents
from candlewick.llm.mixing import Mixture, fit_mixture
from candlewick.llm.pii.examples import generate_synthetic_examples
from candlewick.llm.pii.model import SpanModel, fit_span_model
from candlewick.llm.pii.patterns import RULE_BASED_KINDS
from candlewick.llm.pii.redaction import find_personal_data
from candlewick.llm.quality import assess_quality, fit_line_model
from candlewick.llm.rows import WHITESPACE_CHARS, sample_labelled_docs
from candlewick.llm.simhash import near_duplicate_groups
from candlewick.llm.substrings import remove_repeated_passages
from candlewick.llm.tables import table
from candlewick.llm.token_counts import count_tokens
from candlewick.llm.wrappers import extract_articles

CONTEXT_TOKENS = 1024
# Target fraction of tokens for high-quality text in each language, and for low-quality text.
DOMAIN_TARGETS = {"en": 0.46, "de": 0.2, "fr": 0.2, "es": 0.14, "low_quality": 0.0}

SUBSTRING_DEDUP_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
places AS (SELECT row_no, words, unnest(range(1, len(words) + 1)) AS place FROM texts),
windows AS (
    SELECT row_no, place, words[place] AS word,
           CASE WHEN place + 34 <= len(words)
                THEN array_to_string(words[place:place + 34], ' ') END AS phrase
    FROM places),
starts AS (SELECT *, count(phrase) OVER (PARTITION BY phrase) > 1 AS recurs FROM windows),
judged AS (
    SELECT *, bool_or(recurs) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM starts)
SELECT doc_id, count(place) AS n_words, count(place) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (row_no)
GROUP BY row_no, doc_id
"""


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    benchmark = table(spark, data_dir, "benchmark")
    return flag_contaminated(table(spark, data_dir, "documents"), benchmark)


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with a trigram model, holding one seventh of them out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(table(spark, data_dir, "documents"), held_out)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts = count_tokens(table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of those marked ``certain``."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    certain_spans = F.filter("spans", lambda span: span.certain)
    return find_personal_data(
        table(spark, data_dir, "documents"), train_span_model(spark)
    ).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in RULE_BASED_KINDS),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate lines and filter result."""
    return assess_quality(
        table(spark, data_dir, "documents"), train_line_model(spark, data_dir)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return word counts and a digest of each remaining text."""
    cleaned = remove_repeated_passages(table(spark, data_dir, "documents"))
    normalized = F.trim(
        F.regexp_replace("text", rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalized, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text and its length from each web page."""
    articles = extract_articles(table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def domain_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and number of sampled copies."""
    docs = table(spark, data_dir, "documents")
    return build_mixture(spark, data_dir, docs).document_rates(docs)


def train_line_model(spark: SparkSession, data_dir: str) -> ChainCrf:
    """Train the line classifier on the labelled documents in ``data_dir``."""
    return fit_line_model(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    )


def train_span_model(spark: SparkSession) -> SpanModel:
    """Train the PII span classifier on synthetic examples."""
    return fit_span_model(generate_synthetic_examples(spark))


def build_mixture(
    spark: SparkSession, data_dir: str, docs: DataFrame, max_labelled: int = 10_000
) -> Mixture:
    """Fit sampling rates that rebalance ``docs`` to ``DOMAIN_TARGETS``.

    The domain classifier is trained on at most ``max_labelled`` labelled documents in ``data_dir``.
    """
    corpus = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels")
    domain = F.when(F.col("label") == 0, "low_quality").otherwise(F.col("row.lang"))
    labelled_docs = sample_labelled_docs(corpus, labels, "quality", max_labelled)
    return fit_mixture(
        docs, labelled_docs.select("row.text", domain.alias("domain")), DOMAIN_TARGETS
    )
