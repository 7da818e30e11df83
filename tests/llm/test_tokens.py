"""Check that token files and packed sequences round-trip the tokenizer's output exactly."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from docsync.llm import queries, tokenization
from docsync.llm.corpus import read_table
from docsync.llm.packing import PackingPlan, assemble_sequences, pack_documents
from docsync.llm.token_store import TokenFileLayout, TokenStore
from docsync.llm.tokenization import Encoder, tokenizer_path
from tests.llm.support import documents, make_text
from tests.support import assert_same_rows, physical_plan, collect_rows, setting

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
EDGE_CASE_STRINGS = [
    *" \n\t\x1c\x85\xa0\u2003\u3000\u0301'.,;!?<|1aZsΣİé夜🎬\0",
    "  ",
    "'ll",
    "<|endoftext|>",
]


def reference_token_ids(tokenizer_name: str, texts, end_id: int) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id]
        for t in texts
    ]


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_per_word_encoding_matches_tokenizer_with_small_cache(name, monkeypatch):
    monkeypatch.setattr(tokenization, "REMEMBERED_BYTES", 5000)
    choices = random.Random(0).choices
    texts = [
        "".join(choices([*EDGE_CASE_STRINGS, *" " * 9], k=n % 25)) for n in range(6000)
    ]
    encoder = Encoder(tokenizer_path(name))
    actual = []
    for start in range(0, len(texts), 500):
        ids, offsets = encoder.encode(pa.array(texts).slice(start, 500), end_id=7)
        actual += [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == reference_token_ids(name, texts, 7)


@pytest.mark.parametrize(
    ("encoding", "in_file"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_store_preserves_token_order_and_supports_range_reads(
    spark, tmp_path, encoding, in_file
):
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (1, "twice"),
        (1, "twice"),
        (2, make_text(0, 90_000)),
    ]
    rows += [(n, make_text(n, n % 200)) for n in range(3, 900)]
    docs = documents(spark, rows[::-1], "shard", "offset", "token_ids", "start")
    layout = TokenFileLayout(
        encoding, row_group_bytes=20_000, page_bytes=4000, page_rows=16
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        store = TokenStore.write(
            docs, str(tmp_path / "s"), tokenizer_path(BYTE_BPE), 2, layout
        )
    expected = reference_token_ids(BYTE_BPE, (text for _, text in rows), 2)
    token_stream = list(chain.from_iterable(expected))

    files = [
        pq.ParquetFile(path)
        for path in sorted((tmp_path / "s/tokens").glob("*.parquet"))
    ]
    assert [
        ids for file in files for ids in file.read()["token_ids"].to_pylist()
    ] == expected
    row_groups = [
        file.metadata.row_group(n) for file in files for n in range(file.num_row_groups)
    ]
    assert len(row_groups) > len(files) > 1
    assert all(
        in_file in group.column(4).encodings
        for group in row_groups
        if group.num_rows > 20
    )
    assert all(
        g.column(0).has_column_index and g.column(4).has_offset_index
        for g in row_groups
    )

    starts = accumulate(map(len, expected), initial=0)
    stored = collect_rows(
        store.documents().orderBy("start"), "doc_id", "start", "token_ids"
    )
    assert stored == list(zip((doc_id for doc_id, _ in rows), starts, expected))
    for start, stop in [
        (0, 1),
        (3, 5000),
        (len(token_stream) - 150_000, 10**9),
        (9, 9),
        (10**9, 10**10),
    ]:
        parts = collect_rows(
            store.token_range(start, stop).orderBy("start"), "token_ids"
        )
        assert [token for (ids,) in parts for token in ids] == token_stream[start:stop]

    assert "token_ids" not in physical_plan(store.documents().select("doc_id", "start"))
    assert "EqualTo(doc_id,7)" in physical_plan(store.documents().filter("doc_id = 7"))


def test_empty_input_produces_empty_store_and_no_pieces(spark, tmp_path):
    docs = documents(spark, [])
    path = tokenizer_path(BYTE_BPE)
    assert TokenStore.write(docs, str(tmp_path / "s"), path, 2).documents().isEmpty()
    assert pack_documents(docs, path, 0).isEmpty()


def test_checksums_match_reference_on_generated_corpus(spark, small_dir):
    texts = dict(
        sorted(
            collect_rows(read_table(spark, small_dir, "documents"), "doc_id", "text")
        )
    )
    ids = reference_token_ids(BYTE_BPE, texts.values(), 2)
    starts = accumulate(map(len, ids), initial=0)
    assert_same_rows(
        queries.stored_tokens(spark, small_dir),
        zip(texts, starts, map(len, ids), map(crc32, ids)),
    )

    expected = [
        (
            doc_id,
            start // 2048,
            start,
            len(piece := token_ids[start : start + 2048]),
            crc32(piece),
        )
        for doc_id, token_ids in zip(
            texts, reference_token_ids(WORD_BPE, texts.values(), 0)
        )
        for start in range(0, len(token_ids), 2048)
    ]
    pieces = collect_rows(queries.packed_pieces(spark, small_dir))
    assert_same_rows([piece[:5] for piece in pieces], expected)
    assert (
        len({piece[5] for piece in pieces})
        <= 1.03 * sum(row[3] for row in expected) / 2048 + 1
    )


def reference_bin_packing(lengths: list[int], capacity: int) -> list[list[int]]:
    large_items = sorted((n for n in lengths if 3 * n > capacity), reverse=True)
    bins = []
    while large_items:
        bins.append([large_items.pop(0)])
        if best_fit := next(
            (n for n in large_items if n + bins[-1][0] <= capacity), None
        ):
            large_items.remove(best_fit)
            bins[-1].append(best_fit)
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if candidate_bins := [
            items for items in bins if sum(items) + length <= capacity
        ]:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return bins


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_packing_plan_matches_reference_bin_packing(histogram):
    plan = PackingPlan(histogram, 30)
    sequences = defaultdict(list)
    ranks = defaultdict(list)
    for (
        length,
        first_rank,
        count,
        first_sequence,
        per_sequence,
        offset,
    ) in plan.placements:
        for n in range(count):
            sequences[first_sequence + n // per_sequence].append(
                (offset + n % per_sequence * length, length)
            )
            ranks[length].append(first_rank + n)
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    assert sorted(sequences) == list(range(plan.sequences))
    sequence_lengths = []
    for pieces in map(sorted, sequences.values()):
        *offsets, sequence_length = accumulate(
            (length for _, length in pieces), initial=0
        )
        assert offsets == [offset for offset, _ in pieces]
        sequence_lengths.append(sequence_length)
    assert sorted(sequence_lengths) == sorted(
        map(sum, reference_bin_packing([*Counter(histogram).elements()], 30))
    )


def test_packing_plan_size_is_bounded_for_large_corpus():
    randint = random.Random(0).randint
    plan = PackingPlan({n: randint(1, 10**12 // n) for n in range(1, 2049)}, 2048)
    assert len(plan.placements) < 20 * 2048


def test_packed_sequences_preserve_all_document_tokens(spark):
    texts = {n: make_text(n, n % 40) if n % 3 else "same length" for n in range(300)}
    texts |= {-1: None, -2: "", 2**40: make_text("long", 5000)}
    rows = [*texts.items(), (4, texts[4]), (5, None), (None, "no id")]
    docs = documents(spark, rows, "length", "piece", "offset", "position", "tokens")
    pieces = pack_documents(docs, tokenizer_path(WORD_BPE), end_id=0, capacity=64)
    sequences = dict(collect_rows(assemble_sequences(pieces), "sequence_id", "tokens"))
    assert max(map(len, sequences.values())) == 4 * 64

    tokens_by_doc = defaultdict(list)
    for row in pieces.orderBy("piece").collect():
        assert row.start == len(tokens_by_doc[row.doc_id]) == 64 * row.piece
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")[row.offset :][
            : row.length
        ]
        tokens_by_doc[row.doc_id] += ids.tolist()
    assert tokens_by_doc == dict(
        zip(texts, reference_token_ids(WORD_BPE, texts.values(), 0))
    )
    assert sum(map(len, sequences.values())) == 4 * sum(
        map(len, tokens_by_doc.values())
    )
