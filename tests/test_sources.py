"""Tests for file readers and writers."""

import pytest
from tagloom.sources import text_files
from tagloom.sources.outputs import OutputFolder
from tagloom.sources.tables import read_table
from tests.support import collect_sorted

CSV = '''Sentence #,Word,POS,Tag
,orphan,NN,O
Sentence: 1,The,DT,O
,café,NN,O
,",",",",O
,"""",``,O
Sentence: 2,It,PRP,O
,NA,NNP,O
,"unclosed,NN,O
Sentence: 10,The,nn,O
,Go,VB,O
'''


def _read_part_files(output_dir):
    return "".join(
        path.read_bytes().decode() for path in sorted(output_dir.glob("part-*"))
    )


def test_read_lines_preserves_order_across_partitions(spark, configure, tmp_path):
    lines = [f"é{n} " * (n % 7) + "\x85\x0c\r." * (n % 2) for n in range(900)]
    (tmp_path / "a b+c.txt").write_bytes("\n".join(lines).encode())
    (tmp_path / "windows.txt").write_bytes(b"one\r\n\r\ntwo\r\n")
    configure("spark.sql.files.maxPartitionBytes", 1000)
    actual = collect_sorted(
        text_files.read_lines(spark, str(tmp_path)).drop("file_path", "file_id")
    )
    assert actual[:900] == [("a b+c.txt", n, n, line) for n, line in enumerate(lines)]
    assert actual[900:] == [
        ("windows.txt", 900 + n, n, t) for n, t in enumerate(["one", "", "two"])
    ]


def test_large_file_round_trips_through_multiple_part_files(spark, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines_df = spark.range(500).selectExpr(
        "-id AS line_id",
        "'f.txt' AS file_name",
        "'train' AS split_name",
        "'\ufeff' || id AS line_text",
    )
    text_files.write_text_corpus(lines_df, f"{tmp_path}/corpus")
    assert len(list(tmp_path.rglob("part-*"))) > 4
    result_df = text_files.read_text_corpus(spark, f"{tmp_path}/corpus")
    expected = [("train", "f.txt", n, f"\ufeff{499 - n}") for n in range(500)]
    assert (
        collect_sorted(
            result_df.select("split_name", "file_name", "line_no", "line_text")
        )
        == expected
    )


def test_read_text_corpus_raises_when_splits_are_missing(spark, tmp_path):
    (tmp_path / "corpus.txt").write_text("a b c")
    with pytest.raises(FileNotFoundError, match="train"):
        text_files.read_text_corpus(spark, str(tmp_path))


def test_text_output_is_sorted_and_overwrite_preserves_unrelated_files(
    spark, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    (tmp_path / "notes.txt").write_text("kept")
    for n_rows in (300, 200):
        df = (
            spark.range(n_rows)
            .selectExpr("id", "id % 2 AS half", "string(id) AS text")
            .repartition(5)
        )
        OutputFolder(str(tmp_path)).text(
            "samples", df, "text", ["id"], partition_by=["half"]
        )
    assert _read_part_files(tmp_path / "samples" / "half=1") == "".join(
        f"{n}\n" for n in range(1, 200, 2)
    )
    with pytest.raises(FileExistsError):
        OutputFolder(str(tmp_path)).table("notes.txt", df)
    assert (tmp_path / "notes.txt").read_text() == "kept"
