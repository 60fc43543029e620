"""Test typeahead and combined search on synthetic assets with hand-computed rankings."""

import pytest

from lakeweir.catalog import combined_search, typeahead
from lakeweir.plans import workspace
from lakeweir.plans.catalog import search
from lakeweir.sources.scratch import create_literal_df
from tests.support.frames import (
    add_dataset_file,
    assert_rows,
    at,
    get_physical_plan,
    session_settings,
)

UNTRUNCATED_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "5000"}


@pytest.fixture(scope="module")
def name_index(spark):
    names = "shop.order_items order_log.shop Shop.Orders hr.Résumé a.b.c.d.e.f shop.orders 주문.내역 ...".split()
    assets_df = create_literal_df(
        spark,
        [(f"u{n}", name) for n, name in enumerate(names)],
        "urn string, name string",
    )
    return workspace.stored(
        typeahead.build_word_postings(assets_df), typeahead.INDEX_TABLE
    )


@pytest.mark.parametrize(
    ("typed", "expected"),
    [
        ("SHOP ord", [("u2", 2), ("u5", 2), ("u0", 2), ("u1", 1)]),
        ("ord shop", []),
        ("shop s", [("u2", 1), ("u5", 1), ("u1", 1), ("u0", 1)]),
        ("order_", [("u1", 1), ("u0", 1)]),
        ("items", []),
        ("resumé", [("u3", 1)]),
        ("a b c d e", [("u4", 4)]),
        ("e f a b c", [("u4", 3)]),
        ("주", [("u6", 1)]),
        (" . ", []),
    ],
)
def test_suggestions(name_index, typed, expected):
    result_df = typeahead.suggest(name_index, [typed, typed], hits=10).select(
        "rank_no", "urn", "run_words"
    )
    assert_rows(result_df, [(rank, *hit) for rank, hit in enumerate(expected, 1)])


def test_prefix_filter_is_pushed_down_to_scan(spark, name_index):
    with session_settings(spark, UNTRUNCATED_PLAN_CONF):
        result_df = typeahead.suggest(name_index, ["shop ord"], hits=1)
        assert "StringStartsWith(word,ord)" in get_physical_plan(result_df)
    assert result_df.count() == 1


def test_phrase_matches_rank_above_ngram_matches(spark, tmp_path):
    assets = [
        ("a", "daily_refund_ledger", None, None),
        ("b", "Réfund-Ledger", "led", None),
        ("c", "other", "refund", ["fund", None, "daily"]),
        ("d", "ledger_refund", "REFUND", ["un"]),
        ("e", "unrelated", "xyz", []),
    ]
    columns = ("urn", "table_name", "description", "field_descriptions")
    crawls = [
        dict(zip(columns, asset), recipe="r", crawled_at=at(0)) for asset in assets
    ]
    add_dataset_file(tmp_path, "asset_crawls", crawls * 2)
    indexes = search.shingle_index(spark, str(tmp_path)), search.search_reindex(
        spark, str(tmp_path)
    )
    with session_settings(spark, UNTRUNCATED_PLAN_CONF):
        result_df = combined_search.search(
            *indexes, ["daily refund ledger", "x", ""], hits=3
        )
        assert "In(shingle," in get_physical_plan(
            result_df
        ) and "In(gram," in get_physical_plan(result_df)
    expected = [
        (1, "a", 3, 0, 0, 0, 4),
        (2, "b", 2, 3, 3, 0, 4),
        (3, "c", 0, 16, 9, 12, 4),
    ]
    assert_rows(result_df, [("daily refund ledger", *hit) for hit in expected])
    assert_rows(combined_search.search(*indexes, ["x"], hits=3), [])
