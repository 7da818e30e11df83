"""Tests for bulk files, bulk requests and their senders. No test opens a network connection."""

import io
import json
from dataclasses import replace

import pytest
from docsync.jobs import streams
from docsync.plans.films import MOVIE_MODEL, MOVIES
from docsync.session import create_small_df
from docsync.sinks.delivery import build_index_definition

ACTION_FILMS = ["", "f1", "f2", "f4", "f6", "f7", "f8", "f9"]


def read_json_lines(directory, pattern):
    """Parse each matching JSON Lines file, asserting that non-empty files end with a newline."""
    texts = [file.read_text("utf-8") for file in directory.glob(pattern)]
    assert all(text.endswith("\n") for text in texts if text)
    return [[json.loads(line) for line in text.split("\n")[:-1]] for text in texts]


@pytest.fixture
def actions(spark):
    rows = [("ab"[n % 2], str(n), json.dumps(n)) for n in range(2400)]
    return create_small_df(
        spark, rows, "index_name string, id string, lines string"
    ).coalesce(2)


def test_index_mapping_matches_model():
    mappings = build_index_definition(MOVIE_MODEL)["mappings"]
    fields = mappings["properties"]
    assert mappings["dynamic"] == fields["actors"]["dynamic"] == "strict"
    assert list(fields) == MOVIE_MODEL.names
    assert fields["title"]["fields"] == {"raw": {"type": "keyword"}}
    assert fields["actors"]["properties"]["name"] == {
        "type": "text",
        "analyzer": "ru_en",
    }
