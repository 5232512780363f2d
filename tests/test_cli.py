"""End-to-end CLI tests for batch jobs, streaming jobs and queries."""

import pytest

from tagloom import cli
from tagloom.models import store
from tests.support import read_input_rows


def _run(spark, command):
    return cli.run(spark, cli.build_parser().parse_args(command.split()))


def test_every_command_prints_help(capsys):
    for command in [*cli.JOBS, *cli.STREAMS, "query"]:
        with pytest.raises(SystemExit) as exc_info:
            cli.build_parser().parse_args([command, "--help"])
        assert exc_info.value.code == 0 and "--" in capsys.readouterr().out


def test_train_from_csv_then_evaluate_and_tag_text(spark, odd_dir, tmp_path):
    lines = ["Sentence #,Word,POS,Tag"]
    for n in range(20):
        lines += [f"Sentence: {n},sho,DT,O", ",lamga,NN,O", ",.,.,O"]
    (tmp_path / "corpus.csv").write_text("\n".join(lines), encoding="latin-1")
    _run(
        spark,
        f"train-csv-tagger --source {tmp_path}/corpus.csv --output-dir {tmp_path}/run --epochs 1"
        " --embedding-dim 4 --hidden-dim 3 --kept-fraction 1 --no-sentence-loss",
    )
    model = store.load_model(spark, f"{tmp_path}/run/model")
    assert model.lists["word"].to_pylist() == ["sho", "lamga", ".", "<unk>"]
    assert (model.shape.hidden_dim, model.settings["sentence_loss"]) == (3, False)

    tag_command = f"tag-requests --source {odd_dir}/tag_requests.parquet --model-path {tmp_path}/run/model"
    for _ in range(2):
        _run(spark, f"{tag_command} --output-dir {tmp_path}/tags --tokenizer english")
    n_requests = len(
        {row["request_id"] for row in read_input_rows(odd_dir, "tag_requests")}
    )
    assert spark.read.parquet(f"{tmp_path}/tags/tagged_requests").count() == n_requests

    eval_args = f"--token-rows {tmp_path}/corpus.csv --output-dir {tmp_path}/measured"
    (result,) = _run(
        spark, f"evaluate-models --models {tmp_path}/run/model {eval_args}"
    ).collect()
    assert result[:5] == ("model", "one_way", True, 4 * 3, 0) and result.loss > 0

    (tmp_path / "story.txt").write_text("sho lamga.\n\nSho\n")
    path_args = f"--source {tmp_path}/story.txt --output-dir {tmp_path}/story"
    tagged = _run(
        spark, f"tag-text-files --model-path {tmp_path}/run/model {path_args}"
    )
    assert sorted(tagged.select("line_no", "pos", "word", "is_unknown").collect()) == [
        (0, 0, "sho", False),
        (0, 1, "lamga", False),
        (0, 2, ".", False),
        (2, 0, "Sho", True),
    ]


def test_stream_command_processes_available_input(spark, odd_dir, tmp_path):
    spark.read.parquet(f"{odd_dir}/batch_log.parquet").write.parquet(
        f"{tmp_path}/inbox"
    )
    runs = _run(
        spark,
        f"stream-run-progress --inbox {tmp_path}/inbox --output-dir {tmp_path}/out",
    )
    assert runs.count() == len(
        {row["run_id"] for row in read_input_rows(odd_dir, "batch_log")}
    )


def test_query_command_writes_and_prints_result(spark, odd_dir, tmp_path, capsys):
    cli.main(
        [
            "query",
            "frequency_vocab",
            "--data-dir",
            odd_dir,
            "--output",
            f"{tmp_path}/words",
        ]
    )
    assert "word_id" in capsys.readouterr().out
    assert (
        spark.read.parquet(f"{tmp_path}/words").filter("word = '<pad>'").first().word_id
        == 1
    )
