"""The benchmark questions in this module are synthetic test data."""

import re

import pytest

from candlewick.llm.decontamination import drop_contaminated, flag_contaminated
from candlewick.llm.queries import benchmark_decontamination
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    read_sample_rows,
)

ITEMS_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to school and {3} walks {4} {5} to work. If {6} turns back after {7} {8}, "
    "how far behind {9} is {10} then?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ravi", 5, "km", "Lena", 8, "km", "Ravi", 2, "km", "Lena", "Ravi"
)
CONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    "Tom", 12, "miles", "Ana", "7.5", "miles", "Tom", "three", "miles", "Ana", "Tom"
)
INCONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    "Tom", 9, "miles", "Ana", 9, "feet", "Joe", 9, "hours", "Eva", "Bob"
)
ARITHMETIC_QUESTION = "Compute 12 + 345 * 67 - 89 / 10 + 11 * 1213 - 14 + 15"
GERMAN_QUESTION = "Wie groß ist die Straße, die außen um den großen Platz herum führt, und wer maß sie aus?"
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, ARITHMETIC_QUESTION),
    (None, GERMAN_QUESTION),
    (4, None),
    (5, "too short"),
]


def within_prose(passage: str) -> str:
    return f"{generate_text('before', 40)} {passage} {generate_text('after', 40)}"


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_flags_verbatim_and_reparameterised_items(
    spark, like_a_cluster, broadcast_bytes
):
    verbatim = (True, 1, 1, False)
    reparameterised = (True, 1, 1, True)
    clean = (False, 0, None, False)
    cases = [
        (ORIGINAL_QUESTION, verbatim),
        (ORIGINAL_QUESTION.upper(), verbatim),
        (ORIGINAL_QUESTION.title(), verbatim),
        (re.sub(r"\W+", "\n", ORIGINAL_QUESTION.lower()), verbatim),
        (ORIGINAL_QUESTION.replace("turns back", "turns right back"), verbatim),
        (CONSISTENT_VARIANT, reparameterised),
        (
            f"{CONSISTENT_VARIANT} {CONSISTENT_VARIANT.replace('Tom', 'Kim')}",
            reparameterised,
        ),
        (f"{ARITHMETIC_QUESTION}. {ORIGINAL_QUESTION}", (True, 2, 1, False)),
        (GERMAN_QUESTION.upper(), (True, 1, None, False)),
        (INCONSISTENT_VARIANT, clean),
        (ORIGINAL_QUESTION[:45], clean),
        ("Compute 1 + 2 * 3 - 4 / 5 + 6 * 7 - 8 + 9", clean),
        ("too short", (True, 1, 5, False)),
        ("too very short", clean),
    ]
    rows = [(100 + n, within_prose(passage)) for n, (passage, _) in enumerate(cases)]
    expected = [
        (100 + n, *expected_flags) for n, (_, expected_flags) in enumerate(cases)
    ]
    contaminated_rows = [
        (6, ORIGINAL_QUESTION),
        (None, ORIGINAL_QUESTION),
        (None, ORIGINAL_QUESTION),
        (99, f"{generate_text('long', 30_000)} {ORIGINAL_QUESTION}"),
    ]
    expected += [(doc_id, *verbatim) for doc_id, _ in contaminated_rows]
    expected += [(doc_id, *clean) for doc_id, _ in make_edge_case_docs()]

    docs = create_docs_df(spark, rows + contaminated_rows + make_edge_case_docs())
    items = create_docs_df(spark, BENCHMARK, ITEMS_SCHEMA)
    flags = flag_contaminated(docs, items, broadcast_bytes=broadcast_bytes)
    assert_same_rows(flags.drop("coverage"), expected)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_flags_value_heavy_items_with_substituted_values(spark, broadcast_bytes):
    templates = [
        "Maria invests ${} at {}% for {} years and ${} at {}% for {} years. "
        "How much interest does she earn?",
        "Ravi ran {} km in {} minutes. Lena ran {} km in {} minutes. Who ran faster?",
        "Find the median: {} kg, {} kg, {} kg, {} kg, {} kg, {} kg",
        "{} cm, {} cm, {} cm, {} cm, {} cm, {} cm: which is longest?",
    ]
    items = [
        (n, template.format(500, 4, 3, 800, 6, 2))
        for n, template in enumerate(templates)
    ]
    variants = [template.format(70, 9, 5, 120, 8, 11) for template in templates]
    rows = [*enumerate(variants), *enumerate(map(within_prose, variants))]
    expected = [(n, True, 1, n, 1.0, True) for n, _ in rows]
    clean_texts = [
        templates[1].format(7, 7, 7, 7),
        f"a b c {' '.join(map(str, range(30_000)))} d e f",
    ]
    rows += [(9, text) for text in clean_texts]
    expected += [(9, False, 0, None, 0.0, False)] * len(clean_texts)
    docs = create_docs_df(spark, rows)
    benchmark = create_docs_df(spark, items, ITEMS_SCHEMA)
    assert_same_rows(
        flag_contaminated(docs, benchmark, broadcast_bytes=broadcast_bytes), expected
    )


def test_flags_short_and_cjk_items(spark):
    chinese = "小明有五个苹果，吃掉两个以后还剩下几个苹果？"
    japanese = "スーパーでりんごを三つ買うといくらになりますか"
    items = [
        (1, "Who wrote Hamlet?"),
        (2, chinese),
        (3, japanese),
        (4, "?"),
        (5, "Antonym"),
    ]
    contaminated_rows = [
        (1, "Who wrote Hamlet?"),
        (1, "So WHO WROTE HAMLET"),
        (1, within_prose("who wrote hamlet")),
        (1, f"{generate_text('before', 40)} Who wrote Hamlet?"),
        (2, f"老师问道{chinese[:-1]}请回答"),
        (3, f"では{japanese}と聞いた"),
        (5, within_prose("antonym")),
    ]
    clean_rows = [
        (9, text)
        for text in ("Who wrote Emma?", "Who wrote", "小明有五个苹果", "", None)
    ]
    flags = flag_contaminated(
        create_docs_df(spark, contaminated_rows + clean_rows),
        create_docs_df(spark, items, ITEMS_SCHEMA),
    )
    expected = [(n, True, 1, n, 1.0, False) for n, _ in contaminated_rows]
    assert_same_rows(
        flags, expected + [(9, False, 0, None, 0.0, False)] * len(clean_rows)
    )


def test_phrase_shared_by_many_items_is_not_flagged(spark):
    common_prefix = "Which of the following statements is true of"
    items = [(n, f"{common_prefix} {generate_text(n, 20)}") for n in range(50)]
    rows = [(n, within_prose(common_prefix)) for n in range(50)] + [(50, items[7][1])]
    flags = flag_contaminated(
        create_docs_df(spark, rows), create_docs_df(spark, items, ITEMS_SCHEMA)
    )
    assert_same_rows(flags.where("contaminated"), [(50, True, 1, 7, 1.0, False)])


def test_drops_only_contaminated_rows(spark):
    docs = create_docs_df(
        spark,
        [*make_edge_case_docs(), (6, CONSISTENT_VARIANT), (None, ORIGINAL_QUESTION)],
    )
    clean_docs = drop_contaminated(docs, create_docs_df(spark, BENCHMARK, ITEMS_SCHEMA))
    assert_same_rows(clean_docs, create_docs_df(spark, make_edge_case_docs()))


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK), ([(1, ORIGINAL_QUESTION)], [])]
)
def test_empty_corpus_or_benchmark(spark, rows, items):
    flags = flag_contaminated(
        create_docs_df(spark, rows), create_docs_df(spark, items, ITEMS_SCHEMA)
    )
    assert_same_rows(flags, [(1, False, 0, None, 0.0, False)] * len(rows))


def test_flags_sample_documents_without_python_udfs(spark, market):
    items = [text.upper() for (text,) in read_sample_rows(market, "benchmark", "text")]
    rows = read_sample_rows(market, "documents", "doc_id", "text")
    flags = benchmark_decontamination(spark, market)
    expected = [
        (doc_id, any(item in text.upper() for item in items)) for doc_id, text in rows
    ]
    assert_same_rows(flags.select("doc_id", "contaminated"), expected)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian", flags._jdf.queryExecution().toString()
    )
