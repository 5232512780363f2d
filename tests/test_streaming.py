"""Tests for keyed tables and streaming jobs, including failure recovery."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tagloom.plans import inputs
from tagloom.sources.keyed_table import KeyedTable
from tagloom.sources.tables import SCHEMAS
from tagloom.streaming.counts import CountWords, TrackRuns
from tagloom.streaming.file_loss import ScoreGrowingFiles
from tagloom.streaming.job import MAX_BATCH_BYTES_SETTING
from tagloom.streaming.repeats import deduplicate_within_batches
from tagloom.streaming.sentences import AssembleSentences, IngestCsvFiles
from tests.odd_tables import NOON
from tests.support import table, collect_sorted


def _process_batch(job, *rows):
    input_dir = job.output.path("inbox")
    table(job.spark, SCHEMAS[job.input_layout], rows).write.parquet(
        input_dir, mode="append"
    )
    job.catch_up(input_dir)
    return collect_sorted(job.result())


def _with_crash_after_merge(job_class):
    class CrashingJob(job_class):
        def merge(self, batch, batch_id):
            super().merge(batch, batch_id)
            raise OSError("lost before the micro-batch was committed")

    return CrashingJob


def test_keyed_table_merge_is_idempotent_per_batch(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), "k string, v int", ["k"], growth=1)

    def make_df(*pairs):
        return table(spark, keyed_table.schema, pairs)

    assert collect_sorted(keyed_table.read()) == []
    keyed_table.merge(0, make_df(("a", 1), ("b", 1), ("c", 1)))
    keyed_table.merge(1, make_df(("a", 2)), deletes=make_df(("a", 0), ("b", 0)))
    keyed_table.merge(1, make_df(("a", 99)))
    make_df(("half-written", 0)).write.parquet(f"{tmp_path}/batches-2-2-abandoned")
    assert collect_sorted(keyed_table.read()) == [("a", 2), ("c", 1)]
    keyed_table.merge(2, make_df(("b", 3)))
    assert collect_sorted(keyed_table.read()) == [("a", 2), ("b", 3), ("c", 1)]
    assert collect_sorted(
        keyed_table.read(before=1, among=make_df(("a", 0)).select("k"))
    ) == [("a", 1)]
    scanned = {
        path.split("/")[-2].rpartition("-")[0]
        for path in keyed_table.read().inputFiles()
    }
    assert scanned == {"batches-0-2"}


def _runs(table_dir):
    return sorted(path.name.split("-")[1:3] for path in table_dir.glob("batches-*"))


def test_small_batch_compaction_skips_large_runs_and_append_only_tables(
    spark, tmp_path
):
    for name, key_cols in [("keyed", ["k"]), ("appended", [])]:
        keyed_table = KeyedTable(
            spark, f"{tmp_path}/{name}", "k long", key_cols, growth=3
        )
        for batch_id, n_rows in enumerate([100_000, 1, 50, 50]):
            keyed_table.merge(batch_id, spark.range(n_rows, numPartitions=1).toDF("k"))
        assert keyed_table.read().count() == (100_000 if key_cols else 100_101)
    assert _runs(tmp_path / "appended") == [[n, n] for n in "0123"]
    assert _runs(tmp_path / "keyed") == sorted(
        [*_runs(tmp_path / "appended"), ["1", "3"]]
    )


def test_key_lookup_prunes_large_table_scan(spark, tmp_path, configure):
    configure("spark.sql.adaptive.enabled", "false")
    keyed_table = KeyedTable(spark, str(tmp_path), "k long", ["k"], prune_bytes=0)
    keyed_table.merge(0, spark.range(500_000, numPartitions=1).toDF("k"))
    result_df = keyed_table.read(among=table(spark, "k long", [(5,), (77,)]))
    assert sorted(result_df.collect()) == [(5,), (77,)]
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 50_000


def test_backlog_is_processed_in_bounded_micro_batches(spark, tmp_path, configure):
    configure(MAX_BATCH_BYTES_SETTING, 1)
    job = CountWords(spark, str(tmp_path))
    lines_df = table(
        spark, SCHEMAS["corpus_lines"], [(n, "f", "train", "a") for n in range(2)]
    )
    lines_df.repartitionById(2, col("line_id").cast("int")).write.parquet(
        f"{tmp_path}/inbox"
    )
    assert _process_batch(job, (2, "f", "train", "a"))[-1] == ("train", "a", 3, 0, 0)
    assert job.table.next_batch_id() == 3


def test_map_side_deduplication_reduces_hot_key_and_preserves_all_keys(spark):
    key_expr = f"IF(id % 3 = 0, NULL, {2**62} + id) AS k"
    deduped_df = deduplicate_within_batches(
        spark.range(9000, numPartitions=3).selectExpr(key_expr), ["k"]
    )
    assert deduped_df.selectExpr(
        "count_if(k IS NULL)", "count(DISTINCT k)"
    ).first() == (3, 6000)


def test_sentence_assembly_is_idempotent_on_micro_batch_replay(spark, tmp_path):
    _process_batch(
        AssembleSentences(spark, str(tmp_path)),
        (1, "s1", "a", "DT", None),
        (2, "s2", "b", ",", None),
    )
    with pytest.raises(StreamingQueryException):
        crashing_job = _with_crash_after_merge(AssembleSentences)(spark, str(tmp_path))
        _process_batch(crashing_job, (3, None, None, None, None))
    next_batch = [(4, None, "c", None, None), (5, "s1", None, "NN", None)]
    assert _process_batch(AssembleSentences(spark, str(tmp_path)), *next_batch) == [
        ("s1", 5, ["a", "c"], ["DT", "NN"]),
        ("s2", 4, ["b", "b", "c"], ["<UNK>"] * 3),
    ]


def test_word_count_is_idempotent_on_micro_batch_replay(spark, tmp_path):
    _process_batch(CountWords(spark, str(tmp_path)), (9, "f", "train", "a"))
    with pytest.raises(StreamingQueryException):
        _process_batch(
            _with_crash_after_merge(CountWords)(spark, str(tmp_path)),
            (7, "f", "train", "b a"),
        )
    assert _process_batch(CountWords(spark, str(tmp_path)), (8, "f", "train", "a")) == [
        ("train", "<eos>", 3, 7, 2),
        ("train", "a", 3, 7, 1),
        ("train", "b", 1, 7, 0),
    ]


def test_out_of_order_rows_fail_job_without_changing_output(spark, odd_dir, tmp_path):
    assembly_job = AssembleSentences(spark, f"{tmp_path}/sentences")
    scoring_job = ScoreGrowingFiles(
        spark, f"{tmp_path}/losses", inputs.word_lm(odd_dir)
    )
    for job, fields in [
        (assembly_job, ("s1", "a", "DT", None)),
        (scoring_job, ("f", "train", "sho ul")),
    ]:
        initial_rows = _process_batch(job, (5, *fields))
        with pytest.raises(StreamingQueryException, match="out of order: 4 after 5"):
            _process_batch(job, (4, *fields), (6, *fields))
        assert collect_sorted(job.result()) == initial_rows


def test_only_a_newer_version_replaces_a_file(spark, tmp_path):
    job = IngestCsvFiles(spark, str(tmp_path))

    def make_version(delivery_id, day_offset, csv_body):
        return (
            delivery_id,
            "f.csv",
            NOON + timedelta(day_offset),
            f"header\n{csv_body}".encode(),
        )

    initial_rows = _process_batch(
        job, make_version(5, 0, "s1,a,DT,O\ns2,b,NN,O\nbroken")
    )
    assert [row[1] for row in initial_rows] == ["s1", "s2"]
    assert (
        _process_batch(
            job, make_version(6, -1, "s3,c,NN,O"), make_version(4, 0, "s4,d,NN,O")
        )
        == initial_rows
    )
    assert _process_batch(job, make_version(1, 1, "s2,e,.,O")) == [
        ("f.csv", "s2", 1, ["e"], ["<UNK>"])
    ]
    assert _process_batch(job, make_version(2, 1, "")) == []
    assert (
        spark.read.parquet(f"{tmp_path}/quarantine/invalid_lines").first().line_text
        == "broken"
    )


def test_late_arriving_batch_updates_best_epoch(spark, tmp_path):
    job = TrackRuns(spark, str(tmp_path))

    def make_row(epoch_no, batch_no, loss):
        return 1, "one_way", epoch_no, "valid", batch_no, 10, loss, None, NOON, None

    assert _process_batch(job, make_row(1, 0, 0.5), make_row(2, 0, 0.25)) == [
        (1, 2, 2, 20, 2, 0.25)
    ]
    assert _process_batch(job, make_row(2, 1, 1.0), make_row(2, 0, 0.25)) == [
        (1, 2, 3, 30, 1, 0.5)
    ]
