import pytest

from candlewick.llm.rows import row_key, anti_join_keys
from tests.comparison import assert_same_rows
from tests.llm.corpora import create_docs_df, make_edge_case_docs


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_anti_join_matches_on_both_id_and_text(spark, like_a_cluster, broadcast_bytes):
    rows_to_drop = [(None, None), make_edge_case_docs()[5], (4, "another text")]
    keys = create_docs_df(spark, rows_to_drop).select(row_key().alias("key"))
    remaining_docs = anti_join_keys(
        create_docs_df(spark, make_edge_case_docs()), keys, broadcast_bytes
    )
    assert_same_rows(
        remaining_docs,
        create_docs_df(
            spark, [row for row in make_edge_case_docs() if row not in rows_to_drop]
        ),
    )
