"""Check suffix sorting and substring deduplication against pure Python references."""

import hashlib
import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docsync.llm import queries
from docsync.llm.corpus import read_table
from docsync.llm.substring_dedup import PIECE_SUFFIXES, remove_repeats
from docsync.llm.suffix_sort import sort_suffixes
from tests.llm.support import documents, make_text
from tests.support import assert_same_rows, collect_rows


def brute_force(
    texts: dict[int, str | None], window_size: int
) -> dict[int, tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
            seen.add(window)
        kept_bytes = b"".join(
            data[slice(*match.span())] for match in re.finditer(b"\0+", duplicate_mask)
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], kept_bytes
    return results


def collect_results(deduplicated_df) -> dict:
    rows = collect_rows(deduplicated_df, "doc_id", "removed_spans", "kept_bytes")
    assert len(rows) == len({row[0] for row in rows})
    return {
        doc_id: (list(map(tuple, spans)), kept_bytes)
        for doc_id, spans, kept_bytes in rows
    }


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a" * 19, b"ab" * 11, b"\0", b"\xff", b"b"]), max_size=30
    ),
    st.integers(1, 70),
    st.randoms(use_true_random=False),
)
def test_suffix_order_matches_stable_sort(parts, depth, rng):
    data = b"".join(parts).ljust(depth, b"a")
    count = len(data) - depth + 1
    boundaries = sorted({0, count, *(rng.randint(0, count) for _ in range(2))})
    buckets = np.repeat(np.arange(len(boundaries) - 1), np.diff(boundaries))

    def sort_key(start):
        return buckets[start], data[start : start + depth]

    order, ties = sort_suffixes(
        np.frombuffer(data, "u1"), np.arange(count), np.diff(boundaries), depth
    )
    assert order.tolist() == sorted(range(count), key=sort_key)
    assert ties.tolist() == [
        False,
        *(sort_key(a) == sort_key(b) for a, b in pairwise(order)),
    ]


@pytest.mark.parametrize(
    ("size", "bucket_suffixes"), [(100, 1 << 15), (100, 50), (7, 1000)]
)
def test_dedup_matches_brute_force_across_bucket_sizes(spark, size, bucket_suffixes):
    passage = make_text("passage", 60)
    long_text = make_text("long", 12_000)
    texts = {
        -3: None,
        0: "",
        1: "a" * 99,
        2: "b" * 101,
        3: passage,
        4: passage,
        5: long_text,
        6: "edge "
        + long_text.encode()[PIECE_SUFFIXES - 60 :][:130].decode(errors="ignore"),
        7: "xy" * 40_000,
        8: make_text(8, 10) + passage[:50],
        9: passage[50:110] + make_text(9, 10),
        2**40: make_text("twice", 30) * 2,
    }
    texts |= {
        100 + n: f"{make_text(n, 5)}{passage[: 60 + n]}{make_text(-n, 9)}"
        for n in range(120)
    }
    docs = documents(spark, texts.items())
    deduplicated_df = remove_repeats(docs, size, bucket_suffixes=bucket_suffixes)
    assert collect_results(deduplicated_df) == brute_force(texts, size)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    shared = make_text("shared", 30)
    rows = [
        (1, f"é{shared}é"),
        (1, f"é{shared}é"),
        (1, None),
        (2, f"©{shared}è."),
        (None, shared),
    ]
    docs = documents(
        spark, rows, "id", "bytes", "spans", "offset", "removed_spans", "Kept_Text"
    )
    deduplicated_df = remove_repeats(docs)
    assert_same_rows(
        deduplicated_df.select("doc_id", "kept_text", "id", "spans"),
        [
            (*row, "clash", "clash")
            for row in [(1, f"é{shared}é"), (2, "."), (None, shared)]
        ],
    )
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_repeated_passages_report_matches_brute_force(spark, small_dir):
    texts = dict(
        collect_rows(read_table(spark, small_dir, "documents"), "doc_id", "text")
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force(texts, 100).items()
        for size in [len(texts[doc_id].encode())]
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(queries.repeated_passages(spark, small_dir), expected)
