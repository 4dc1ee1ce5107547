"""Mix a corpus to target weights when a document may belong to several domains in part.

A naive Bayes classifier, learnt from a labelled table, gives each document a posterior over the
domains. A document with t tokens, posterior p and sampling rate r then supplies r * t * p[d] tokens
to domain d on average. Projected gradient descent finds nonnegative rates for which these sums
match the targets in the least-squares sense. Only built-in functions are used, and only one number
per domain ever leaves the executors.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.rows import with_row_keys, row_key, sanitize_text, words
from candlewick.runtime import materialized

_CHECKPOINT_INTERVAL = 8
_PSEUDO_COUNT = 0.1

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes over hashed words. ``weights`` has at most ``buckets`` rows."""

    domains: list[str]
    log_priors: list[float]
    weights: DataFrame
    buckets: int


@dataclass(frozen=True)
class Mixture:
    """Fitted rates, one row per distinct document, and each domain's wanted and expected tokens."""

    rates: DataFrame
    domains: list[str]
    wanted: list[float]
    expected: list[float]
    seed: int

    def document_rates(self, docs: DataFrame) -> DataFrame:
        """For each row: doc_id, n_tokens, posteriors (by domain), rate and the copies drawn."""
        named = F.map_from_arrays(
            F.lit(self.domains).cast("array<string>"), "posteriors"
        )
        rated = docs.select(row_key().alias("key")).join(self.rates, "key")
        return rated.select(
            F.col("key.id").alias("doc_id"),
            "n_tokens",
            named.alias("posteriors"),
            "rate",
            self._copies().alias("copies"),
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """The mixed corpus: each row as often as it was drawn, numbered from 1 in ``copy``.

        All columns are kept, except that one already named ``copy`` is replaced.
        """
        drawn = self.rates.select("key", self._copies().alias("copies")).filter(
            "copies > 0"
        )
        numbers = F.explode(F.sequence(F.lit(1), "copies")).alias("number")
        copies = with_row_keys(docs).join(drawn, "key").select("row", numbers)
        numbered = F.col("row").withField("copy", F.col("number"))
        return copies.select(numbered.alias("row")).select("row.*")

    def _copies(self) -> Column:
        """The rate rounded up or down by a hash of the document, so that its mean is the rate."""
        chance = F.shiftrightunsigned(F.xxhash64("key", F.lit(self.seed)), 11) / 2.0**53
        return F.floor(F.col("rate") + chance)


def fit_classifier(
    labelled: DataFrame, domains: Sequence[str], buckets: int = 1 << 16
) -> DomainClassifier:
    """Learn those of the ``domains`` that have words in ``labelled`` (text, domain).

    Rows with a null or another domain are ignored, and repeated rows count each time.
    """
    texts = labelled.select("domain", "text").filter(
        F.col("domain").isin(list(domains))
    )
    counts = materialized(
        _hash_words(texts, "domain", buckets)
        .dropna()
        .groupBy("domain", "bucket")
        .agg(F.count("*").alias("n"), F.count_if(F.col("place") == 0).alias("texts"))
    )
    sizes = sorted(counts.groupBy("domain").agg(F.sum("n"), F.sum("texts")).collect())
    # Every domain is smoothed towards the same floor, so a rare word doesn't favour small domains.
    floor = _PSEUDO_COUNT / buckets
    log_chances = [
        F.log(
            F.sum(F.when(F.col("domain") == domain, F.col("n")).otherwise(0)) / total
            + floor
        )
        for domain, total, _ in sizes
    ]
    weights = counts.groupBy("bucket").agg(_double_array(log_chances).alias("weights"))
    priors = [math.log(texts) for _, _, texts in sizes]
    return DomainClassifier(
        [domain for domain, _, _ in sizes], priors, weights, buckets
    )


def domain_posteriors(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """For each distinct document's ``key``: its n_rows, n_tokens (words) and posteriors.

    Words aren't independent, so the evidence of n words is divided by the root of n. That keeps
    mixed documents mixed. A document without words has the priors.
    """
    rows = docs.select(row_key().alias("key"), "text")
    hashed = _hash_words(rows, "key", classifier.buckets)
    each_domain = range(len(classifier.domains))
    sums = (
        hashed.join(F.broadcast(classifier.weights), "bucket", "left")
        .groupBy("key.id", "key.text_hash")
        .agg(
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("n_rows"),
            F.count("place").alias("n_words"),
            _double_array([F.sum(F.col("weights")[d]) for d in each_domain]).alias(
                "evidence"
            ),
        )
        .withColumn("n_tokens", F.expr("n_words div n_rows"))
    )
    damping = F.col("n_rows") * F.sqrt(F.greatest("n_tokens", F.lit(1)))
    scores = [
        prior + F.coalesce(F.col("evidence")[d], F.lit(0.0)) / damping
        for d, prior in enumerate(classifier.log_priors)
    ]
    odds = F.transform("scores", lambda score: F.exp(score - F.array_max("scores")))
    total = F.aggregate("odds", F.lit(0.0), lambda so_far, more: so_far + more)
    return (
        sums.withColumn("scores", _double_array(scores))
        .withColumn("odds", odds)
        .select(
            F.struct("id", "text_hash").alias("key"),
            "n_rows",
            "n_tokens",
            F.transform("odds", lambda own: own / total).alias("posteriors"),
        )
    )


def fit_mixture(
    docs: DataFrame,
    labelled: DataFrame,
    targets: Mapping[str, float],
    token_budget: float | None = None,
    max_rate: float = math.inf,
    tolerance: float = 1e-4,
    max_steps: int = 200,
    seed: int = 42,
) -> Mixture:
    """Fit a nonnegative rate, at most ``max_rate`` if given, per row of ``docs`` (doc_id, text).

    ``targets`` gives each domain's share of ``token_budget``, which defaults to the corpus's own
    size. Domains without labelled words can't be recognised, and the others divide their share.
    Targets that can't be met are approached as closely as the rates allow; ``Mixture.expected``
    shows how closely. A warning gives the wanted and expected tokens of each domain that is off by
    more than ``tolerance`` of the budget.

    Null and empty texts have no tokens and get rate 0. Repeated rows all count and get the same
    rate and draw; null and repeated ids are told apart by their texts. With no usable labels, all
    other documents get one even rate. An empty table gives no rows; other columns are ignored.
    """
    if not targets or min(targets.values()) < 0 or sum(targets.values()) <= 0:
        raise ValueError("targets must be nonnegative, and not all zero")
    classifier = fit_classifier(labelled, list(targets))
    domains = classifier.domains
    members = materialized(domain_posteriors(docs, classifier))
    size = members.agg(F.sum(F.col("n_rows") * F.col("n_tokens"))).first()[0] or 0
    budget = size if token_budget is None else token_budget

    even = F.when(
        F.col("n_tokens") > 0, min(max_rate, budget / max(size, 1))
    ).otherwise(0.0)
    rates = members.withColumn("rate", even)
    if shares := sum(targets[domain] for domain in domains):
        wanted = [budget * targets[domain] / shares for domain in domains]
        rates, expected = fit_rates(rates, wanted, max_rate, tolerance, max_steps)
    else:
        wanted = expected = _expected_domain_tokens(rates, F.col("rate"), len(domains))
    for domain, wants, gets in zip(domains, wanted, expected):
        if abs(gets - wants) > tolerance * budget:
            _log.warning(
                "domain %s: %.0f tokens wanted, %.0f expected", domain, wants, gets
            )
    return Mixture(rates, domains, wanted, expected, seed)


def fit_rates(
    rates: DataFrame,
    wanted: Sequence[float],
    max_rate: float,
    tolerance: float,
    max_steps: int,
) -> tuple[DataFrame, list[float]]:
    """Improve the ``rate`` of rows (n_rows, n_tokens, posteriors); also give the expected tokens.

    Each domain's squared error is divided by its size. Each document's gradient is divided by its
    tokens and by the share of their wanted tokens that its domains have, so scarce domains converge
    as fast as others. The curvature is then at most 1, so a whole step is safe. One step is one
    aggregation. The descent ends once a step moves no domain by over ``tolerance`` of the budget.
    """
    available = _expected_domain_tokens(rates, F.lit(1.0), len(wanted))
    scales = [max(has, wants, 1.0) for has, wants in zip(available, wanted)]
    plenty = sum(
        F.col("posteriors")[d] * (has / scales[d]) for d, has in enumerate(available)
    )
    expected = _expected_domain_tokens(rates, F.col("rate"), len(wanted))
    for step in range(1, max_steps + 1):
        errors = [
            (gets - wants) / scale
            for gets, wants, scale in zip(expected, wanted, scales)
        ]
        gradient = sum(F.col("posteriors")[d] * error for d, error in enumerate(errors))
        ceiling = F.when(F.col("n_tokens") > 0, float(max_rate)).otherwise(0.0)
        moved = F.col("rate") - F.try_divide(gradient, plenty)
        projected = F.least(F.greatest(moved, F.lit(0.0)), ceiling)
        rates = rates.withColumn("rate", projected)
        if step % _CHECKPOINT_INTERVAL == 0:
            rates = materialized(rates)
        before, expected = expected, _expected_domain_tokens(
            rates, F.col("rate"), len(wanted)
        )
        if max(
            abs(now - then) for now, then in zip(expected, before)
        ) <= tolerance * sum(wanted):
            break
    return rates, expected


def _expected_domain_tokens(
    members: DataFrame, rate: Column, domains: int
) -> list[float]:
    """The tokens that each domain gets on average at these rates."""
    tokens = rate * F.col("n_rows") * F.col("n_tokens")
    sums = _double_array(
        [F.sum(tokens * F.col("posteriors")[d]) for d in range(domains)]
    )
    return [total or 0.0 for total in members.agg(sums).first()[0]]


def _hash_words(rows: DataFrame, carried: str, buckets: int) -> DataFrame:
    """Each word's ``place`` and ``bucket``; one row of nulls for a text without words."""
    each = rows.select(
        carried, F.posexplode_outer(words(sanitize_text())).alias("place", "word")
    )
    bucket = F.when(
        F.col("word").isNotNull(), F.pmod(F.xxhash64("word"), F.lit(buckets))
    )
    return each.select(carried, "place", bucket.alias("bucket"))


def _double_array(values: Sequence[Column]) -> Column:
    return F.array(*values).cast("array<double>")
