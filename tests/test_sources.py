from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tests.odd_feeds import EDGE_CASE_STRINGS
from tests.rows import row_multiset, make_df, values
from tests.stops import stopped_before_publishing
from tillhouse.schemas import AMOUNT, BIGINT, TEXT, build_schema
from tillhouse.sources.csv import (
    MissingColumnsError,
    read_csv,
    read_csv_inferred,
    write_csv,
)
from tillhouse.sources.feeds import read_feeds
from tillhouse.sources.journal import Journal
from tillhouse.sources.scratch import new_folder
from tillhouse.sources.versioned import VersionedTable

NOTES_SCHEMA = build_schema(id=BIGINT, text=TEXT)

SPECIAL_CHARS = '",\\\r\n #\0a\N{ZERO WIDTH NO-BREAK SPACE}'
SHORT_TEXTS = [
    "".join(characters)
    for length in range(5)
    for characters in product(SPECIAL_CHARS, repeat=length)
]

texts = (
    st.none() | st.text(st.sampled_from(SPECIAL_CHARS + "\t"), max_size=5) | st.text()
)


def notes(spark, *rows):
    return make_df(spark, "id long, text string", rows)


@given(st.lists(st.tuples(texts, texts), min_size=150, max_size=150))
@example(
    [
        (a, b)
        for a in [None, *EDGE_CASE_STRINGS, "\r", "\n", '"', '""', "NULL", "\\N", "#"]
        for b in [None, "", a]
    ]
)
@example([(text, text) for text in SHORT_TEXTS])
def test_csv_round_trip_preserves_strings(spark, rows):
    df = make_df(spark, "a string, b string", rows)
    path = new_folder(spark, "csv")
    write_csv(df, path)
    assert row_multiset(read_csv(spark, path, df.schema)) == row_multiset(rows)


def test_empty_csv_keeps_header(spark, folder):
    write_csv(notes(spark), folder)
    assert values(read_csv(spark, folder, NOTES_SCHEMA)) == []


def test_read_csv_matches_columns_by_name_and_ignores_extras(spark, tmp_path):
    (tmp_path / "notes.csv").write_bytes(b"text,other,id\r\nNone,x,1\r\n")
    assert values(read_csv(spark, str(tmp_path), NOTES_SCHEMA)) == [(1, "None")]


def test_read_csv_raises_on_missing_column(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("id\n1\n")
    with pytest.raises(MissingColumnsError, match="lacks text"):
        read_csv(spark, str(tmp_path), NOTES_SCHEMA)


@pytest.mark.parametrize("content", ["id,note\n2,b\n", "id,text\ntwo,b\n"])
def test_read_csv_fails_if_any_file_is_invalid(spark, tmp_path, content):
    (tmp_path / "a.csv").write_text("id,text\n1,a\n")
    (tmp_path / "b.csv").write_text(content)
    with pytest.raises(Exception, match="lacks text|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), NOTES_SCHEMA).collect()


def test_schema_inference_respects_overrides_and_keeps_dates_and_times_as_strings(
    spark, tmp_path
):
    (tmp_path / "t.csv").write_text(
        "n,code,amount,time,day\n1,007,0.10,09:30:00,2024-02-29\n"
    )
    df = read_csv_inferred(spark, str(tmp_path), {"code": TEXT, "amount": AMOUNT})
    assert [dtype for _, dtype in df.dtypes] == [
        "int",
        "string",
        "decimal(14,2)",
        "string",
        "date",
    ]
    assert values(df) == [(1, "007", Decimal("0.10"), "09:30:00", "2024-02-29")]


def test_csv_feed_without_feed_seq_is_numbered_in_file_order(spark, tmp_path):
    feed_dir = tmp_path / "stg_promotions.csv"
    feed_dir.mkdir()
    header = "channel,discount_pct,promotion_name,promotion_type\n"
    (feed_dir / "1.csv").write_text(header + "Web,5,Z,None\n")
    (feed_dir / "2.csv").write_text(header + "Web,5,Y,None\nWeb,5,A,None\n")
    promotions = read_feeds(spark, str(tmp_path)).promotions
    assert sorted(values(promotions, "feed_seq", "promotion_name")) == [
        (1, "Z"),
        (2, "Y"),
        (3, "A"),
    ]


def test_missing_feed_error_includes_feed_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="stg_sales"):
        read_feeds(spark, str(tmp_path)).table("stg_sales")


def test_versioned_table_overwrites_only_specified_partitions(spark, folder):
    table = VersionedTable(spark, folder, NOTES_SCHEMA, partition_by="text")
    assert values(table.read()) == []
    table.append(notes(spark, (1, "a"), (2, "b=/ %"), (3, "c")), mark=1, owner="test")
    old_snapshot = table.read()
    unchanged_files = table.read(["a"]).inputFiles()
    table.replace(notes(spark, (4, "c")), ["b=/ %", "c"], mark=2)

    assert row_multiset(table.read()) == row_multiset([(1, "a"), (4, "c")])
    assert table.read(["a"]).inputFiles() == unchanged_files
    assert table.state == {"mark": 2, "owner": "test"}
    assert old_snapshot.count() == 3
    assert len(table.unused_paths()) == 2


@pytest.mark.parametrize("partition_by", [None, "text"])
def test_compaction_merges_files_and_keeps_rows_and_state(spark, folder, partition_by):
    table = VersionedTable(spark, folder, NOTES_SCHEMA, partition_by)
    for row_id in (1, 2):
        table.append(notes(spark, (row_id, "a")), mark=row_id)
    table.compact()
    assert (row_multiset(table.read()), table.state) == (
        row_multiset([(1, "a"), (2, "a")]),
        {"mark": 2},
    )
    assert len(table.read().inputFiles()) == 1


def test_versioned_table_finds_and_replaces_individual_files(spark, folder):
    table = VersionedTable(spark, folder, NOTES_SCHEMA, partition_by="text")
    partition = "b=/ %"
    table.append(notes(spark, (1, partition)).union(notes(spark, (2, partition))))
    file_names = table.files_holding(lambda df: df.filter("id = 2"))
    assert values(table.read_files(file_names)) == [(2, partition)]
    table.replace_files(notes(spark, (3, partition)), file_names)
    assert sorted(values(table.read([partition]), "id")) == [1, 3]
    assert [path.endswith(*file_names) for path in table.unused_paths()] == [True]


def test_interrupted_write_leaves_rows_and_state_unchanged(spark, folder):
    table = VersionedTable(spark, folder, NOTES_SCHEMA)
    table.replace(notes(spark, (1, "a")), mark=1)
    with stopped_before_publishing("versions"):
        table.replace(notes(spark, (2, "b")), mark=2)
    assert (values(table.read()), table.state) == ([(1, "a")], {"mark": 1})

    table.replace(table.read().selectExpr("text", "id + 1 AS id"))
    assert values(table.read()) == [(2, "a")]


def test_journal_entry_cannot_be_overwritten(spark, folder):
    journal = Journal(spark, folder, NOTES_SCHEMA)
    assert values(journal.read()) == []
    journal.append("first", {"id": 1, "text": "two\nlines"})
    with pytest.raises(FileExistsError):
        journal.append("first", {"id": 2, "text": None})
    assert values(journal.read()) == [(1, "two\nlines")]


def make_stub_session(master, **conf):
    context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_dirs_are_under_shared_checkpoint_dir():
    session = make_stub_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_folder(session, "step").startswith("hdfs:///shared/tillhouse-app/step-")


def test_only_local_session_falls_back_to_temp_dir():
    assert Path(new_folder(make_stub_session("local[2]"), "step")).is_absolute()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder(make_stub_session("yarn"), "step")
