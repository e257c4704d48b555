"""Tests for report jobs on small synthetic datasets with hand-computed expected rows."""

import json

import pytest

from tests.shops import START, at, tables_from_boxes, write_shop
from tests.sql import assert_same_rows
from trug.registry import all_jobs
from trug.settings import Thresholds


def corner_shop() -> dict:
    """Build a dataset whose multi-label baskets are ab, abcd, abc, ac and be."""
    tables = tables_from_boxes(
        [
            (1, 1, 20230101, "ab"),
            (2, 1, 20230102, "abcd"),
            (3, 2, 20240101, "ab"),
            (3, 3, 20240101, "c"),
            (4, 2, 20240102, "ac"),
            (5, None, None, "be"),
            (None, 3, 20240303, "a"),
            (6, 3, None, "e"),
        ]
    )
    requests = [(1, None, "a,a2,b,a")] * 2 + [
        (2, 1, "n, a,"),
        (3, None, ""),
        (4, None, None),
    ]
    edges = ["ad", "da", "bd", "ab", "cb", "dz", "ze", "ff"]
    return tables | {
        "cart_box_item": tables["cart_box_item"] * 2,
        "variety": tables["variety"]
        + [("a2", "a", "x"), ("f", "f", "x"), ("n", "a", None)],
        "customer_list": [("one", n) for n in (1, 1, 2)]
        + [("two", n) for n in (2, 3, None)],
        "suggestion_request": [(*request, START) for request in requests],
        "draft_basket": [(1, ["a x", "a x", None, "B x"]), (2, []), (3, None)],
        "replacement": [*map(tuple, edges), ("f", None)],
    }


def special_boxes() -> dict:
    boxes = [
        (1, 1, 10, None),
        (2, 1, 20, None),
        (3, 2, None, 50),
        (4, None, 7, 7),
        (None, 2, 7, 7),
    ]
    return {
        "cart_box": [
            (
                box_id,
                purchase,
                customer,
                None,
                "box-assorted",
                total_items,
                fill_pct,
                START,
            )
            for box_id, (purchase, customer, total_items, fill_pct) in enumerate(boxes)
        ]
    }


def two_profiles() -> dict:
    boxes = [
        (n, n, 20230102, keys) for n, keys in enumerate(["abcd", "abce", "abc"], 1)
    ]
    memberships = [("one", 1), ("one", 1), ("one", 3), ("two", 1), ("two", 2)]
    return tables_from_boxes(boxes) | {"customer_list": memberships}


def misspelled_groups() -> dict:
    tables = tables_from_boxes(
        [(1, None, None, "a"), (2, None, None, "a"), (None, None, None, "a")]
    )
    lines = [
        (1, 1, "a "),
        (1, 1, "a "),
        (2, 1, "a "),
        (3, 2, " a"),
        (4, 2, "a"),
        (5, 3, "A"),
    ]
    return tables | {
        "variety": tables["variety"] + [("n", "a", None)],
        "cart_box_item": [
            (item_id, box_id, "a", group, START) for item_id, box_id, group in lines
        ],
    }


def fetched_versions() -> dict:
    def make_page(
        page_id: int, day: int, model: str = "cart_box_item", **box_fields
    ) -> tuple:
        body = {"results": [], "fetched_results": {"cart_box": {"7": box_fields}}}
        return page_id, model, at(days=day), json.dumps(body)

    versions = [
        make_page(1, 2, purchase=1, customer=1),
        make_page(2, 2, customer=2),
        make_page(3, 1, customer=3),
    ]
    return {"result_page": [*versions, make_page(4, 9, "cart_box", customer=4)]}


# Job name -> (dataset builder, job arguments, expected rows).
CASES = {
    "special_box_moments": (
        special_boxes,
        {},
        [
            ("current_percentage", 1, 50.0, None),
            ("box_count", 2, 1.5, 0.5**0.5),
            ("total_items", 1, 15.0, None),
        ],
    ),
    "variety_profiles": (corner_shop, {}, [(1, 4, 4, "0,1,2,3")]),
    "product_vocabulary": (
        corner_shop,
        {},
        [
            ("group", "a", 0, 2, 1),
            ("group", "b", 1, 2, 1),
            ("group", "c", 2, 3, 1),
            ("group", "d", 3, 1, 1),
            ("variety", "a a", 0, 2, 1),
            ("variety", "b b", 1, 2, 1),
            ("variety", "c c", 2, 3, 1),
            ("variety", "d d", 3, 1, 1),
        ],
    ),
    "profile_counts_by_cutoff": (
        corner_shop,
        {"cutoffs": (20230101, 20240101, 20240102), "breadth_limits": (1, 3)},
        [
            (20230101, 1, 3, 2, 4),
            (20230101, 3, 3, 1, 4),
            (20240101, 1, 1, 1, 2),
            (20240101, 3, 1, 0, 2),
            (20240102, 1, 0, 0, 0),
            (20240102, 3, 0, 0, 0),
        ],
    ),
    "list_signatures": (
        two_profiles,
        {},
        [
            *[("one", group, 1, 1.0, 1.0) for group in "abc"],
            ("one", "d", 1, 1.0, 2.0),
            *[("two", group, 2, 1.0, 1.0) for group in "abc"],
            *[("two", group, 1, 0.5, 1.0) for group in "de"],
        ],
    ),
    "unresolvable_labels": (
        misspelled_groups,
        {},
        [("a  x", 2, 1, "a", 2), (" a x", 1, 1, "", 0)],
    ),
    "list_baskets": (
        corner_shop,
        {"size_limit": 2},
        [("one", 2, "a x|b x|c x|d x", 4), ("two", 3, "a x|b x|c x", 3)],
    ),
    "variety_rules": (
        corner_shop,
        {"thresholds": Thresholds(1, 0.6, 0.75)},
        [
            ("a", "b", 3, 0.6, 0.75, 0.9375),
            ("b", "a", 3, 0.6, 0.75, 0.9375),
            ("a", "c", 3, 0.6, 0.75, 1.25),
            ("c", "a", 3, 0.6, 1.0, 1.25),
        ],
    ),
    "list_itemsets": (
        corner_shop,
        {"thresholds": Thresholds(1, 0.75, 0)},
        [
            ("one", "a x", 4, 1.0, 0.8),
            ("one", "b x", 3, 0.75, 0.8),
            ("one", "a x|b x", 3, 0.75, 0.6),
            ("two", "a x", 2, 1.0, 0.8),
            ("two", "c x", 2, 1.0, 0.6),
            ("two", "a x|c x", 2, 1.0, 0.6),
        ],
    ),
    "open_cart_suggestions": (
        corner_shop,
        {"thresholds": Thresholds(1, 0.6, 0.75)},
        [(7, 1, "b x", 0.75), (7, 2, "c x", 0.75)],
    ),
    "top_suggestions_per_customer": (
        corner_shop,
        {"thresholds": Thresholds(1, 0.25, 0.5)},
        [
            ("one", 2, 1, "d x", 1.0),
            ("two", 3, 1, "a x", 1.0),
            ("two", 3, 2, "b x", 0.5),
        ],
    ),
    "seed_from_customer": (
        corner_shop,
        {},
        [(1, "a x|b x|c x", 3), (2, "a x|c x", 2), (3, "c x|e x", 2)],
    ),
    "seed_from_varieties": (
        corner_shop,
        {},
        [(1, 3, 0, 0, "a x|b x", 2), (2, 3, 2, 1, "", 0), (3, 1, 1, 0, "", 0)],
    ),
    "suggested_labels": (
        corner_shop,
        {"thresholds": Thresholds(1, 0.5, 0.75)},
        [
            (1, "a x", 2, 2, 1.0, True),
            (1, "b x", 1, 1, 0.75, True),
            (1, "c x", 3, 1, 1.0, False),
        ],
    ),
    "rule_threshold_sweep": (
        corner_shop,
        {"size_limits": (1, 4), "support_pcts": (60,), "confidence_pcts": (75, 76)},
        [
            (1, 60, 75, 5, 5, 4, 3),
            (1, 60, 76, 5, 5, 1, 0),
            (4, 60, 75, 0, 0, 0, 0),
            (4, 60, 76, 0, 0, 0, 0),
        ],
    ),
    "rule_drift": (
        corner_shop,
        {"thresholds": Thresholds(1, 1, 1)},
        [
            ("a x", "b x", "gone", 1.0, 1.0, 0.5, 0.5),
            ("b x", "a x", "gone", 1.0, 1.0, 0.5, 1.0),
            ("a x", "c x", "new", 0.5, 0.5, 1.0, 1.0),
            ("c x", "a x", "new", 0.5, 1.0, 1.0, 1.0),
        ],
    ),
    "rule_holdout_hit_rate": (
        corner_shop,
        {"thresholds": Thresholds(1, 0.6, 0.6)},
        [
            ("a x", 1, 1, 1, 1.0, 1.0),
            ("b x", 0, 1, 0, None, 0.0),
            ("c x", 1, 1, 1, 1.0, 1.0),
        ],
    ),
    "varieties_for_labels": (corner_shop, {}, [(1, "a", "a x"), (1, "a2", "a x")]),
    "replacement_varieties": (corner_shop, {}, [(1, "c", 1), (1, "d", 2)]),
    "replacement_families": (
        corner_shop,
        {},
        [
            *[(key, "a", 6, 6) for key in "abcdez"],
            *[(key, key, 1, 0) for key in ("a2", "f", "n")],
        ],
    ),
    "nearest_selling_replacement": (
        corner_shop,
        {},
        [
            ("b", "a", 1, 1),
            ("d", "a", 1, 1),
            ("e", "a", 3, 1),
            *[(key, None, None, None) for key in ("a2", "f", "n")],
        ],
    ),
    "extract_fetched_boxes": (
        fetched_versions,
        {},
        [(7, None, 2, None, None, None, None, 3)],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_job_output_matches_hand_computed_rows(spark, tmp_path, name):
    build_tables, job_kwargs, expected = CASES[name]
    result_df = all_jobs()[name](
        spark, write_shop(tmp_path, build_tables()), **job_kwargs
    )
    assert_same_rows(result_df.collect(), expected)
