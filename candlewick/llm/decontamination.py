"""Find benchmark items in documents, also where numbers, names or units were changed.

Both sides are reduced to templates: "Ravi walks 5 km" becomes "<name> walks <number> <unit>".
Windows of the templates are hash-joined, and the matches that lie on one alignment must fill their
slots consistently: what is one value in the item is one value in the document, and the other way
round. Case, punctuation and white space don't matter. Only built-in functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.rows import (
    BROADCAST_BYTES,
    lookup_join,
    row_key,
    sanitize_text,
    anti_join_keys,
)
from candlewick.runtime import materialized

# Han and kana, with the kana length marks. They are written without spaces between words.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}ーｰ"
# Other letters. Naming a to z first spares most text the search for its script.
_LETTER = rf"[a-zA-Z[[\p{{L}}\p{{M}}]&&[^{_UNSPACED_SCRIPTS}]]]"
# Runs of letters, numerals, the signs that stand for a unit, and single Han or kana characters.
_TOKEN = (
    rf"{_LETTER}++|[0-9]++(?:[.,][0-9]++)*+|[\p{{Sc}}%°]|[{_UNSPACED_SCRIPTS}]\p{{M}}*+"
)
# Numbers that are written as words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen""".split()
# Units of length, mass, volume, time, speed, money and proportion.
_UNITS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints gallon gallons
    seconds minute minutes hour hours day days week weeks month months year years mph kph knots
    $ € £ ¥ ₹ cent cents dollar dollars euro euros rupee rupees yen % percent ° degrees""".split()
# Words that open sentences and questions, and so are capitalised without being names.
_SENTENCE_STARTERS = """
    The An This That These Those There He She It We You They His Her Its Their Each Every All
    What Which Who When Where Why How If Then And But Or In On At To Of For From By With After
    Before Is Are Was Were Do Does Did Find Compute Calculate Solve Let Given Suppose""".split()
_SPANS_TYPE = "array<struct<place: int, width: int>>"


@dataclass(frozen=True)
class MatchRules:
    """When a document counts as holding an item.

    Matching windows of ``window`` tokens must cover ``min_tokens`` of the item's tokens, or
    ``min_share`` of them if that is fewer. Alignments at most ``max_drift`` tokens apart are one
    occurrence, which allows for inserted and dropped words. An alignment is consistent if the
    distinct values on either side number at least ``min_consistency`` of the distinct pairings.

    A window that is mostly slots is widened until it holds half a window of other words. An item
    with fewer such words in all, like a bare sum, is nothing but its values and must keep them.
    """

    window: int = 6
    min_tokens: int = 16
    min_share: float = 0.7
    max_drift: int = 8
    min_consistency: float = 0.8


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Judge each row of ``docs`` (doc_id, text) against ``benchmark`` (item_id, text).

    Gives doc_id, contaminated, n_items and, for the best covered item, item_id, coverage and
    reparameterised (whether a slot's value differs). Ties go to the smallest item_id.

    Null and empty texts are clean, and items without tokens match nothing. An item shorter than a
    window must occur whole, with its own values. Rows with null or repeated ids are judged by their
    own text, and a repeated item counts once. With no items all rows are clean; no documents give
    no rows. Other columns are ignored.
    """
    rank = F.struct(-F.col("coverage"), "item_id", "coverage", "reparameterised")
    verdicts = (
        find_item_occurrences(docs, benchmark, rules, broadcast_bytes)
        .groupBy("key")
        .agg(F.count_distinct("item").alias("n_items"), F.min(rank).alias("best"))
    )
    judged = docs.select(row_key().alias("key")).join(verdicts, "key", "left")
    return judged.select(
        F.col("key.id").alias("doc_id"),
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("best.reparameterised", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """The rows, with all their columns, that ``flag_contaminated`` finds clean."""
    return anti_join_keys(docs, find_item_occurrences(docs, benchmark, rules))


def find_item_occurrences(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """One row for each place where a document (``key``) holds enough of an ``item``."""
    index = materialized(_build_item_windows(benchmark, rules.window))
    lengths = index.agg(F.collect_set(F.size("asked"))).first()[0]
    texts = docs.select(
        row_key().alias("key"), _tokenize(sanitize_text()).alias("tokens")
    )
    texts = texts.withColumn("template", template(F.col("tokens")))
    shorter = sorted(length for length in lengths if length < rules.window)
    windows = _build_windows(
        texts, rules.window, F.lit(max(lengths, default=0)), shorter
    )
    windows = windows.select(
        "key", "place", "signature", F.col("values").alias("found")
    )
    needed = F.least(F.lit(rules.min_tokens), F.col("item_tokens") * rules.min_share)
    signatures = index.groupBy("signature").agg(F.min(needed).alias("needed"))
    join = partial(lookup_join, spread_by="key", broadcast_bytes=broadcast_bytes)
    hits = _filter_candidate_documents(join(windows, signatures, ["signature"]))
    matches = join(hits, index, ["signature"])

    by_offset = Window.partitionBy("key", "item").orderBy("offset")
    apart = F.col("offset") - F.lag("offset").over(by_offset) > rules.max_drift
    covered = F.size(F.array_distinct(F.flatten(F.collect_list("covered"))))
    return (
        _consistent_alignments(matches, rules)
        .withColumn("occurrence", F.count_if(apart).over(by_offset))
        .groupBy("key", "item", "item_tokens", "occurrence")
        .agg(
            covered.alias("covered"),
            F.bool_or("reparameterised").alias("reparameterised"),
        )
        .filter(F.col("covered") >= needed)
        .select(
            "key",
            "item",
            F.col("item.id").alias("item_id"),
            (F.col("covered") / F.col("item_tokens")).alias("coverage"),
            "reparameterised",
        )
    )


def template(tokens: Column, with_names: bool = True) -> Column:
    """The tokens in lower case, with ``<number>``, ``<name>`` and ``<unit>`` for their values."""
    line = F.concat(F.lit(" "), F.array_join(tokens, " "))
    line = F.regexp_replace(line, " [0-9][^ ]*+", " <number>")
    if with_names:
        not_names = "|".join(
            _SENTENCE_STARTERS + [word.title() for word in _NUMBER_WORDS]
        )
        name = rf" (?=\p{{Lu}}\p{{Ll}})(?!(?:{not_names})(?: |$))[^ ]++"
        line = F.regexp_replace(line, name, " <name>")
    return F.transform(
        F.split(F.ltrim(_casefold(line)), " "),
        lambda token: F.when(token.isin(_UNITS), "<unit>")
        .when(token.isin(_NUMBER_WORDS), "<number>")
        .otherwise(token),
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN), 0)


def _casefold(text: Column) -> Column:
    """Lower case, in which "ß" equals the "SS" of a copy in capitals."""
    return F.replace(F.lower(text), F.lit("ß"), F.lit("ss"))


def _build_windows(
    texts: DataFrame, length: int, longest: Column, shorter: Sequence[int] = ()
) -> DataFrame:
    """One row per window of ``template``: its ``place``, ``signature``, ``values`` and ``slots``.

    A window that is mostly slots would fit any list of names or numbers, so it stands for its
    values. With other values it is found by the wider windows around it, up to ``longest`` tokens.
    Windows of the ``shorter`` lengths also stand for their values, as does a text under ``length``.
    """
    size = F.size("template")
    word_places = F.array_compact(
        F.transform("is_slot", lambda slot, at: F.when(~slot, at))
    )
    marked = (
        texts.withColumn(
            "is_slot", F.transform("template", lambda token: token.startswith("<"))
        )
        .withColumn("bounds", F.concat(F.array(F.lit(-1)), word_places, F.array(size)))
        .withColumn("wider", _widen_spans(F.col("bounds"), length, longest))
    )

    def spans_of(width: int) -> Column:
        last = F.greatest(size - width, F.lit(0))
        places = F.sequence(F.lit(0), last)
        widths = F.array_repeat(F.lit(width), last + 1)
        return F.arrays_zip(places, widths).cast(_SPANS_TYPE)

    # No lambdas from here on: they end code generation, and each window would copy its whole text.
    spans = marked.select(
        "*", F.inline(F.concat(*map(spans_of, [*shorter, length]), "wider"))
    )
    place, width = F.col("place"), F.col("width")
    shape, values, slots = (
        F.slice(name, place + 1, width) for name in ("template", "tokens", "is_slot")
    )
    n_slots = sum(F.get("is_slot", place + k).cast("int") for k in range(length))
    literal = (F.least(width, size) < length) | (
        (width == length) & (2 * n_slots > length)
    )
    spelling = F.when(literal, _casefold(F.array_join(values, " "))).otherwise(
        F.concat_ws(" ", shape)
    )
    return spans.withColumns(
        {"signature": F.xxhash64(spelling), "values": values, "slots": slots}
    )


def _widen_spans(bounds: Column, length: int, longest: Column) -> Column:
    """The windows that are mostly slots, widened either way until they hold half a window of words.

    ``bounds`` lists the places of the words that aren't slots, between -1 and the text's length.
    """
    words = (length + 1) // 2

    def around(n: Column) -> Column:
        before, first, last, after = (
            F.get(bounds, n + k) for k in (0, 1, words, words + 1)
        )
        starts = _inclusive_range(
            F.greatest(before, last - longest) + 1, F.least(first, last - length)
        )
        ends = _inclusive_range(
            F.greatest(last + 1, first + length), F.least(after, first + longest) - 1
        )
        return F.concat(
            F.transform(starts, lambda start: F.struct(start, last - start + 1)).cast(
                _SPANS_TYPE
            ),
            F.transform(ends, lambda end: F.struct(first, end - first + 1)).cast(
                _SPANS_TYPE
            ),
        )

    runs = _inclusive_range(F.lit(0), F.size(bounds) - words - 2)
    sparse = F.filter(
        runs, lambda n: F.get(bounds, n + words + 1) - F.get(bounds, n) > length + 1
    )
    return F.flatten(F.transform(sparse, around))


def _inclusive_range(first: Column, last: Column) -> Column:
    """The numbers from ``first`` up to ``last``; none if that is smaller."""
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array())


def _build_item_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """The items' windows, in three forms, as names can't be told in a copy in another case."""
    items = benchmark.select(
        row_key("item_id").alias("item"), _tokenize(sanitize_text()).alias("tokens")
    )
    tokens = F.col("tokens")
    forms = F.array(
        template(tokens), template(tokens, False), F.transform(tokens, _casefold)
    )
    templates = items.filter(F.size(tokens) > 0).withColumn(
        "template", F.explode(forms)
    )
    return (
        _build_windows(templates, length, F.size(tokens))
        .groupBy(
            "signature",
            "item",
            F.size(tokens).alias("item_tokens"),
            F.col("place").alias("item_place"),
            F.col("values").alias("asked"),
        )
        .agg(F.max("slots").alias("slots"))
    )


def _filter_candidate_documents(hits: DataFrame) -> DataFrame:
    """The windows of those documents in which all matches together cover the ``needed`` tokens.

    So a stock phrase that many items and documents share is never paired with each of its items.
    """
    document = Window.partitionBy("key")
    earlier = document.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("place") + F.size("found")
    further = end - F.greatest("place", F.max(end).over(earlier))
    enough = F.sum("further_tokens").over(document) >= F.col("needed")
    return (
        hits.distinct()
        .withColumn("further_tokens", F.greatest(further, F.lit(0)))
        .withColumn("enough", enough)
        .filter("enough")
        .drop("further_tokens", "enough", "needed")
    )


def _consistent_alignments(matches: DataFrame, rules: MatchRules) -> DataFrame:
    """For each ``offset`` of an item in a document, the item's tokens that count as ``covered``.

    Where the slots are filled inconsistently, only the windows with unchanged values count.
    """
    pairings = F.transform(
        F.filter(F.arrays_zip("slots", "asked", "found"), lambda token: token.slots),
        lambda slot: F.struct(
            _casefold(slot.asked).alias("old"), _casefold(slot.found).alias("new")
        ),
    )
    unchanged = F.forall("pairings", lambda pairing: pairing.old == pairing.new)
    span = F.struct(F.col("item_place").alias("at"), F.size("asked").alias("width"))
    alignments = (
        matches.withColumns(
            {"pairings": pairings, "offset": F.col("place") - F.col("item_place")}
        )
        .groupBy("key", "item", "item_tokens", "offset")
        .agg(
            F.array_distinct(F.flatten(F.collect_set("pairings"))).alias("pairings"),
            F.collect_set(span).alias("matched"),
            F.collect_set(F.when(unchanged, span)).alias("verbatim"),
        )
    )
    values = [F.size(F.array_distinct(f"pairings.{side}")) for side in ("old", "new")]
    consistent = F.least(*values) >= rules.min_consistency * F.size("pairings")
    spans = F.when(consistent, F.col("matched")).otherwise(F.col("verbatim"))
    tokens = F.flatten(
        F.transform(spans, lambda own: F.sequence(own.at, own.at + own.width - 1))
    )
    return alignments.select(
        "key",
        "item",
        "item_tokens",
        "offset",
        F.array_distinct(tokens).alias("covered"),
        (consistent & ~unchanged).alias("reparameterised"),
    )
