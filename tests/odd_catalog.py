"""A small catalog of edge-case rows. All data, including the malformed JSON, is synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from docsync.sources.catalog import SCHEMAS

EPOCH = datetime(1970, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(seconds: float) -> datetime:
    """Return a timestamp `seconds` into the session time zone's daylight saving gap."""
    return datetime(2022, 3, 13, 2, 0) + timedelta(seconds=seconds)


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write(directory: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all source tables to `directory` as Parquet. Omitted tables are written empty."""
    directory.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def make_movie_json(**fields) -> str:
    return json.dumps(
        {"id": "f1", "imdb_rating": 1, "genre": ["x"], "title": "T", **fields}
    )


TABLES = {
    "filmwork": [
        ("f1", "Star Wars", "The actor's running wars. Ann Lee, ann LEE!", 8.1, at(1)),
        ("f2", "Войны и книги", None, None, at(2)),
        ("f3", "No Genre", "Joan van Arc, Joan Arc, la la la", 5.0, at(3)),
        ("f4", " Tie \tbreak ", "", 6.0, at(2)),
        ("f5", None, "café 3.14 sci-fi 夜行 🎬", 7.0, at(4)),
        ("f6", "Epoch", 'line\nbreak {"index":{"_index": \\', -1.0, EPOCH),
        ("f7", "No Stamp", "wars of the road", 92.0, None),
        ("f8", " \n", "the and и", 10.0, at(2)),
        ("f9", "Nameless | cast", "War", 0.0, at(4)),
        ("", "", None, 6.5, at(0.000001)),
    ],
    "genre": [
        ("g1", "Action", "Wars and roads", at(1)),
        ("g2", "Sci|Fi", None, at(1)),
        ("g3", "Empty", "the", at(1)),
        ("g4", "Noir", "", at(1)),
        ("g5", None, "войне", at(2)),
        ("g6", "Action", "running", None),
    ],
    "person": [
        ("p1", "Ann Lee", at(1)),
        ("p2", "Bob Ray, Jr.", at(1)),
        ("p3", "Joan of Arc", at(3)),
        ("p4", "Ann Lee", at(1)),
        ("p5", "E|F", at(1)),
        ("p6", None, at(5)),
        ("p7", "", None),
        ("p8", "La La", datetime(1969, 12, 31)),
    ],
    "genre_filmwork": [
        *[
            (film, "g1")
            for film in ("f1", "f1", "f2", "f4", "f6", "f7", "f8", "f9", "", "n1")
        ],
        ("f1", "g2"),
        ("f1", "g5"),
        ("f1", "g6"),
        ("f3", "g5"),
        ("f3", "g7"),
        ("f5", "g4"),
        ("gone", "g3"),
        (None, "g1"),
        ("f2", None),
        (None, None),
        (None, None),
    ],
    "person_filmwork": [
        ("f1", "p1", "actor"),
        ("f1", "p1", "actor"),
        ("f1", "p2", "actor"),
        ("f1", "p1", "director"),
        ("f1", "p3", "director"),
        ("f1", "p6", "director"),
        ("f1", "p3", "writer"),
        ("f2", "p3", "producer"),
        ("f2", "p1", "Actor"),
        ("f2", "p6", "director"),
        ("f2", "p9", "actor"),
        ("f3", "p2", "director"),
        ("f4", "p5", "actor"),
        ("f4", "p7", "writer"),
        ("f4", "p7", "director"),
        ("f5", "p5", None),
        ("f5", "p5", ""),
        ("f9", "p6", "actor"),
        ("f9", "p6", "actor"),
        ("f9", "p6", "writer"),
        ("n1", "p1", "actor"),
        ("gone", "p4", None),
        (None, "p1", "actor"),
        ("f1", None, "actor"),
    ],
    "filmwork_changes": [
        (1, 1, at(70), "f1", "Star Wars", None, 8.1, at(5)),
        (1, 1, at(70), "f1", "Star Wars", None, 8.1, at(5)),
        (2, 1, at(65), "f1", "STAR WARS II", "wars running", 8.2, at(5)),
        (3, 1, at(60), "f2", "Late", None, 1.0, at(3)),
        (4, 1, at(60), "f5", "Mended", None, 7.0, at(6)),
        (5, 1, at(60), "f4", " TIE BREAK ", "", 6.0, at(2)),
        (6, 3, at(120), "f1", None, "cleared", None, at(7)),
        (7, 3, at(121), "n1", "New", "new roads", None, at(6)),
        (8, 3, at(122), "f2", "Tied", None, 1.0, at(6)),
        (9, 3, at(123), "f7", "Still no stamp", None, 2.0, None),
        (10, 4, at(180), "f6", "Ancient", None, 2.0, datetime(1600, 1, 1, 0, 0, 0, 1)),
        (11, 6, at(240), "f5", "Mended", None, 7.0, at(8)),
        (12, 6, at(241), "f5", None, None, 7.0, at(9)),
        (13, 6, at(242), "f5", "Mended", None, 7.0, at(10)),
        (14, 6, at(243), "n2", "Unlinked", None, 7.0, at(11)),
        (15, 6, at(244), "n2", "Unlinked too", None, 7.0, at(10)),
    ],
    "genre_changes": [
        (1, 1, at(60), "g2", "Sci-Fi", "renamed", at(5)),
        (2, 1, at(60), "g1", "Action", None, at(5)),
        (3, 2, at(120), "g7", "Fresh", None, at(6)),
        (4, 2, at(120), "g1", None, None, at(0)),
    ],
    "person_changes": [
        (1, 1, at(60), "p6", "Named At Last", at(6)),
        (2, 1, at(60), "p2", "Old Name", at(0)),
        (3, 2, at(120), "p9", "Newcomer", at(7)),
        (3, 2, at(120), "p9", "Newcomer", at(7)),
        (4, 5, at(180), "p5", None, at(8)),
        (5, 5, at(180), "p7", "Unstamped", None),
    ],
    "root_deletes": [
        (1, 1, at(60), "filmwork", "f4"),
        (1, 1, at(60), "filmwork", "f4"),
        (2, 2, at(241.5), "filmwork", "f5"),
        (3, 2, at(1), "person", "p6"),
        (4, 3, at(100), "person", "p5"),
        (5, 4, at(200), "genre", "g2"),
        (6, 4, at(1), "genre", "g2"),
        (7, 5, at(200), "Filmwork", "f1"),
        (8, 5, at(200), "person", "f2"),
        (9, 6, at(200), None, "f2"),
        (10, 6, at(200), "genre", None),
    ],
    "genre_filmwork_changes": [
        (1, 1, at(60), "remove", "f2", "g1"),
        (2, 1, at(60), "add", "f3", "g3"),
        (2, 1, at(60), "add", "f3", "g3"),
        (3, 2, at(60), "add", "f1", "g1"),
        (5, 2, at(120), "add", "f6", "g1"),
        (4, 5, at(120), "remove", "f6", "g1"),
        (6, 5, at(180), "REMOVE", "f6", "g1"),
        (7, 6, at(180), None, "f7", "g1"),
        (8, 6, at(180), "add", None, "g3"),
    ],
    "person_filmwork_changes": [
        (1, 1, at(60), "remove", "f5", "p5", None),
        (2, 1, at(90), "add", "f8", "p4", "actor"),
        (3, 4, at(60), "remove", "f8", "p4", "actor"),
        (4, 4, at(60), "remove", "f1", "p1", "actor"),
        (5, 6, at(60), "add", "f7", "p3", None),
        (6, 6, at(60), "remove", "f7", "p1", "writer"),
    ],
    "packed_films": [
        (
            1,
            "a",
            1.0,
            "X||Y ",
            "Old",
            None,
            "D1|D2",
            "A, Jr.|B",
            None,
            "1,A, Jr.|2,B",
            "",
        ),
        (2, "a", 2.0, "", "New", None, None, "A, Jr.|", "W", "1,A, Jr.|2,", ",W"),
        (2, "a", 2.0, "", "New", None, None, "A, Jr.|", "W", "1,A, Jr.|2,", ",W"),
        (3, "a", 3.0, "X", "No comma", None, None, "E|F", None, "5,E|F", None),
        (4, "b", 3.0, "X", "No names", None, None, None, None, "5,E", None),
        (5, "c", None, "X", "No rating", None, None, None, None, None, None),
        (6, None, 1.0, None, None, None, None, None, None, None, None),
        (7, "d", 1.0, "X|X", "", "", "", "Dropped", "Dropped", "", None),
    ],
    "document_feed": [
        (
            1,
            1,
            "movies",
            make_movie_json(description="first", actors=[{"id": 7, "name": True}]),
        ),
        (
            9,
            1,
            "movies",
            make_movie_json(id="f2", title="Войны и книги", imdb_rating="0"),
        ),
        (2, 2, "movies", make_movie_json(title=1984, imdb_rating="7.5")),
        (2, 2, "movies", make_movie_json(title=1984, imdb_rating="7.5")),
        (
            3,
            2,
            "movies",
            make_movie_json(imdb_rating="high", genre=[None, ["x"]], title={"a": 1}),
        ),
        (
            4,
            2,
            "movies",
            make_movie_json(
                id="f2", actors=[None, "x", {"id": [], "age": 1}], writers={}
            ),
        ),
        (
            5,
            4,
            "movies",
            make_movie_json(budget=None, actors=[{"id": "", "name": "", "a.b": 1}] * 2),
        ),
        (15, 4, "movies", make_movie_json(id="orphan", poster=None)),
        (6, 4, "Movies", make_movie_json()),
        (7, 4, "movies", make_movie_json()[:-1]),
        (8, 4, "genre", None),
        (10, 4, "genre", "[]"),
        (11, 4, "genre", '{"id": "g1", "name": "Action", "film_ids": []}'),
        (12, 4, "genre", "{}"),
        (13, 4, "person", ' {"\\u0069d": "p6", "fullname": "", "film_ids": null} '),
        (
            14,
            4,
            "person",
            '{"id": 5, "Fullname": "x", "film_ids": [{"imdb_rating": true}]}',
        ),
    ],
    "sync_state": [
        ("film_work_updated_at", "2022-03-13 05:00:02+03:00", "f2"),
        ("person_updated_at", "yesterday", None),
        ("studio_updated_at", "2022-05-09 04:00:00", None),
    ],
    "stop_words": [
        *[("english", word) for word in ("the", "and", "of", "no")],
        ("russian", "и"),
        ("german", "war"),
    ],
}
