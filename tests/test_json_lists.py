"""Tests for reading large JSON arrays in parallel. All inputs, valid or not, are synthetic."""

import json
import random

import pytest

from meterbook.session import session_settings
from meterbook.sources import text_files
from meterbook.sources.json_lists import read_json_lists
from meterbook.sources.list_format import json_elements
from meterbook.sources.side_import import SideImport
from meterbook.sources.text_files import TextFiles
from meterbook.storage.locations import Location
from tests.support import collect_sorted

EDGE_CASES = [
    *(
        "",
        " ",
        ",",
        "[]",
        " [ ] \n",
        "[[]]",
        "[1]",
        "[1],",
        ",[1]",
        "[1,]",
        "[,1]",
        "[1,,2]",
    ),
    *(
        "[1],[2]",
        "[1,2][3,4]",
        "[1,2",
        "1,2]",
        '{"a":1,"b":[2,3]}',
        "[1,NaN]",
        "\ufeff[1,2]",
    ),
    *(
        '["a,b',
        '["a\\,b"]',
        '[",,,,,,,,"]',
        '["\\\\","\\",",1.50,1e3]',
        "[1,2] x",
        "[{],[}]",
    ),
]


def value(rng, depth=0):
    text = "".join(rng.choices('a,,"\\[]{}é😀\n ', k=rng.randrange(9)))
    if depth > 2 or rng.random() < 0.5:
        return rng.choice([text, text, None, 1.5, True])
    items = [value(rng, depth + 1) for _ in range(rng.randrange(5))]
    return rng.choice([items, {f"{text}{i}": item for i, item in enumerate(items)}])


def random_list(rng):
    elements = [value(rng) for _ in range(rng.randrange(30))]
    text = json.dumps(elements, indent=rng.choice([None, 1]), ensure_ascii=False)
    drop_index = rng.randrange(len(text))
    return rng.choice([text, text[:drop_index] + text[drop_index + 1 :]])


@pytest.mark.parametrize("chunk_pieces", [1, 5])
def test_chunked_read_matches_whole_file_parse(
    spark, tmp_path, monkeypatch, chunk_pieces
):
    monkeypatch.setattr(text_files, "CHUNK_PIECES", chunk_pieces)
    rng, expected = random.Random(chunk_pieces), []
    for file_id, text in enumerate(
        EDGE_CASES + [random_list(rng) for _ in range(60)], start=1
    ):
        (tmp_path / f"{file_id:03}.json").write_bytes(text.encode())
        if (elements := json_elements(text)) is None:
            expected.append((file_id, 0, "bad_file", None))
        else:
            expected += [
                (file_id, i, "loaded", item) for i, item in enumerate(elements, start=1)
            ]
    (tmp_path / "not-utf8.json").write_bytes(b'[1,"\xff",2]')
    expected.append((file_id + 1, 0, "bad_file", None))

    entries_df = SideImport.of_paths(spark, {"registry": str(tmp_path)}).entries[
        "registry"
    ]
    assert (
        collect_sorted(entries_df, "file_id", "place", "status", "record_json")
        == expected
    )


def test_single_line_dump_is_split_across_tasks_and_preserves_order(spark, tmp_path):
    rng = random.Random(1)
    records = [json.dumps({"id": i, "attributes": value(rng)}) for i in range(20_000)]
    (tmp_path / "dump.json").write_text(f"[{','.join(records)}]")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        pages = read_json_lists(TextFiles(Location(spark, tmp_path))).orderBy(
            "first_place"
        )
        pages = pages.collect()
    assert max(len(page.entries) for page in pages) < len(records) / 10
    actual = [
        pair for page in pages for pair in enumerate(page.entries, page.first_place)
    ]
    assert actual == list(enumerate(records, start=1))


def test_empty_directory_returns_no_pages(spark, tmp_path):
    assert read_json_lists(TextFiles(Location(spark, tmp_path))).collect() == []
