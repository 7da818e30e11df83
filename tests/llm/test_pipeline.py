"""End-to-end tests of each pipeline stage on a synthetic corpus with known edge cases."""

import pytest

import corpus_pipeline
from docsync.llm.corpus import read_table
from docsync.session import create_small_df
from docsync.workspace import stage
from tests.llm.support import make_text, add_conflicting_columns, words
from tests.support import collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "kept",
    "class_id",
    "kept_text",
    "removed_spans",
    "rate",
    "copy",
    "length",
)
PASSAGE = make_text("passage", 70)

CLEAN_DOCS = {n: make_text(n, 150) for n in range(100, 300)} | {
    300: make_text("long", 50_000)
}
DIRTY_DOCS = {
    1: None,
    2: "",
    3: " | ".join(words("junk", 80)),
    400: CLEAN_DOCS[100],
    401: CLEAN_DOCS[101] + " One more.",
    402: f"{make_text(402, 90)}\n{PASSAGE}",
    403: f"{make_text(403, 90)}!\t{PASSAGE}",
    404: PASSAGE,
}


def write_corpus(spark, corpus_dir, rows):
    docs = add_conflicting_columns(
        create_small_df(spark, rows, DOCUMENTS_SCHEMA), *CONFLICTING_COLUMNS
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(3, 0, 0), (100, 1, None), (101, None, 0)] if rows else []
    labels = create_small_df(spark, labels, "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    rows = [
        (doc_id, text, "en" if doc_id % 7 else None, None, None)
        for doc_id, text in (CLEAN_DOCS | DIRTY_DOCS).items()
    ]
    rows += [rows[0], (None, make_text("no id", 50), "xx", "web", 7)]
    corpus_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows)
    tables = [read_table(spark, corpus_dir, "documents")]
    for _, apply_stage in corpus_pipeline.STAGES:
        tables.append(stage(apply_stage(spark, tables[-1], corpus_dir)))
    return tables


def collect_texts(docs):
    return dict(collect_rows(docs, "doc_id", "text"))


def test_intermediate_stages_preserve_input_columns(outputs):
    for table in outputs[1:-1]:
        assert table.dtypes == outputs[0].dtypes
        assert set(collect_rows(table, *CONFLICTING_COLUMNS)) == {
            ("clash",) * len(CONFLICTING_COLUMNS)
        }


def test_each_filter_drops_only_expected_documents(outputs):
    raw_ids, filtered_ids, deduped_ids, span_deduped_ids = (
        set(collect_texts(table)) for table in outputs[:4]
    )
    assert (
        raw_ids - filtered_ids,
        filtered_ids - deduped_ids,
        deduped_ids - span_deduped_ids,
    ) == ({1, 2, 3}, {400, 401}, {404})
    assert outputs[2].count() == len(deduped_ids)


def test_keeps_only_first_occurrence_of_duplicate_passage(outputs):
    before = collect_texts(outputs[2])
    after = collect_texts(outputs[3])
    expected_text = f"{make_text(403, 90)}!\t"
    assert {
        doc_id: text for doc_id, text in after.items() if text != before[doc_id]
    } == {403: expected_text}
    assert collect_rows(outputs[3].filter("doc_id = 403"), "n_chars") == [
        (len(expected_text),)
    ]


def test_samples_mixture_and_packs_all_sampled_documents(outputs):
    candidates = collect_texts(outputs[3])
    sampled = collect_texts(outputs[4])
    assert sampled.items() < candidates.items() and outputs[4].count() == len(sampled)
    assert len(sampled) / len(candidates) == pytest.approx(
        corpus_pipeline.MIXTURE_SHARE, abs=0.1
    )
    assert {doc_id for (doc_id,) in collect_rows(outputs[5], "doc_id")} == set(
        sampled
    ) - {None}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
