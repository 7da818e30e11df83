"""Tests for deobfuscation and toxicity scoring on held-out texts. The insults are synthetic test data."""

import random
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest

from docsync.llm import queries
from docsync.llm.corpus import read_table
from docsync.llm.deobfuscation import BOUNDARY, build_lattice, deobfuscate_texts
from docsync.llm.toxicity import ToxicityModel
from docsync.session import create_small_df
from tests.llm.support import documents, make_text
from tests.support import physical_plan, collect_rows

INSULTS = ["idiot", "stupid", "loser", "fool", "worthless"]
LABELS_SCHEMA = "doc_id long, toxic int"

OBFUSCATION_CASES = {
    "You 1d10t!": "you idiot!",
    "a i d i o t here": "a idiot here",
    "s.t.u.p.1.d, $tup!d, st*pid": "stupid, stupid, stupid",
    "loooooser fooooool f00l": "loser fool fool",
    "iiddiioott w0rthle$$": "idiot worthless",
    "idioot sstupid i*d*i*o*t fool": "idiot stupid idiot fool",
    "In 2024: 1 2 3, 100% +5 bacedi$$$": "in 2024: 1 2 3, 100% +5 bacedi$$$",
    "Plain  text\nstays, déjà 夜": "plain  text\nstays, déjà 夜",
    "": "",
}


@pytest.fixture(scope="module")
def model(spark):
    sample = random.Random(0).sample
    insults = [sample(INSULTS, 1 + n % 3) if n % 5 == 0 else [] for n in range(600)]
    texts = [
        " ".join([make_text(n, 20), "a", *terms, make_text(-n, 9)])
        for n, terms in enumerate(insults)
    ]
    labels = [
        *((n, int(bool(terms))) for n, terms in enumerate(insults)),
        (None, 1),
        (7000, None),
    ]
    docs = documents(
        spark, [*enumerate(texts), (7000, None)], "id", "label", "restored_text"
    )
    return ToxicityModel.train(docs, create_small_df(spark, labels, LABELS_SCHEMA))


def test_deobfuscates_words_and_preserves_other_text(spark, model):
    restored_df = deobfuscate_texts(
        documents(spark, enumerate([*OBFUSCATION_CASES, None])), model.characters
    )
    assert dict(collect_rows(restored_df, "text", "restored_text")) == {
        **OBFUSCATION_CASES,
        None: "",
    }


@pytest.mark.parametrize("span", ["1d10t", "l 0 s 3 r", "f***0|", "b4c3d1111", "x.y.z"])
def test_viterbi_finds_minimum_cost_path(model, span):
    def path_cost(path):
        text = "".join(candidate for candidate, _ in path)
        return (
            sum(cost for _, cost in path)
            + model.characters.extend(BOUNDARY, f"{text} ")[1]
        )

    best_path = min(product(*build_lattice(span)), key=path_cost)
    assert model.characters.decode(build_lattice(span)) == "".join(
        candidate for candidate, _ in best_path
    )


def test_long_obfuscated_span_is_fully_decoded(model):
    (restored,) = model.characters.restore(pa.array(["i d i o t " * 5000])).to_pylist()
    assert restored == "idiot " * 5000


def test_scores_are_invariant_to_obfuscation_and_position(spark, model):
    clean = [None, "", make_text("clean", 100_000), "r2d2 and 3 apples"]
    toxic = [
        "an idiot loser",
        "an 1d10t l o s e r",
        make_text("long", 100_000) + " idioooot l0ser",
    ]
    docs = documents(spark, [(None, text) for text in (clean + toxic) * 2], "score")
    scores = dict(collect_rows(model.score(docs), "text", "score"))
    assert all(0 < scores[text] < 0.1 for text in clean)
    single_insult_docs = documents(
        spark, [(n, f"{make_text(n, 50)} {word}") for n, word in enumerate(INSULTS)]
    )
    assert collect_rows(model.score(single_insult_docs), "min(score) > 0.9") == [
        (True,)
    ]
    assert len({scores[text] for text in toxic}) == 1 and 0.9 < scores[toxic[0]] <= 1


def test_untrained_model_returns_low_scores(spark):
    untrained = ToxicityModel.train(
        documents(spark, []), create_small_df(spark, [], LABELS_SCHEMA)
    )
    assert untrained.score(documents(spark, [])).isEmpty()
    assert collect_rows(
        untrained.score(documents(spark, [(1, "1d10t")])), "score < 0.1"
    ) == [(True,)]


def test_held_out_f1_on_generated_corpus(spark, large_dir):
    scores = queries.toxicity_scores(spark, large_dir)
    assert "Exchange" not in physical_plan(scores)
    held_out_df = scores.filter("held_out").join(
        read_table(spark, large_dir, "labels"), "doc_id"
    )
    confusion = Counter(collect_rows(held_out_df, "toxic", "predicted"))
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.9
    )
