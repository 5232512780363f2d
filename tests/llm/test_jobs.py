"""Tests for CLI jobs: chaining operators through Parquet tables and reusing saved models."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tagloom.llm import cli, model_tables
from tagloom.llm.fingerprints import OrderMinHash
from tagloom.llm.license_templates import TEMPLATES
from tagloom.llm.quality import Network, QualityModel
from tagloom.llm.random_indexing import word_vectors
from tagloom.llm.tree_model import TreeModel
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_prose
from tests.support import records, table


@pytest.fixture
def stored(spark, tmp_path):
    def write(name, schema, rows):
        table(spark, schema, rows).write.parquet(str(tmp_path / name))
        return tmp_path / name

    return write


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner whose default output directory is named after the command."""

    def run(name, **options):
        options = {"output_dir": tmp_path / name} | options
        args = [
            f"--{option.replace('_', '-')}={value}" for option, value in options.items()
        ]
        return records(cli.run(spark, cli.build_parser().parse_args([name, *args])))

    return run


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def _make_html_page(text):
    return f'<nav><a href="/">Home</a></nav><div class="story"><p>{text}</p></div><footer>Fin'


def _make_low_quality_text(seed):
    # Synthetic spam: uppercase prose with exclamation marks between words.
    return generate_prose(seed, 100).upper().replace(" ", "!! ")


def test_saved_models_extract_and_filter_new_pages(spark, tmp_path, stored, command):
    pages = [
        (_make_html_page(generate_prose(n, 60)), generate_prose(n, 60))
        for n in range(20)
    ]
    command(
        "train-extractor",
        source=stored("marked", "html string, main_text string", pages),
    )
    docs = [
        (n, generate_prose(n, 100) if n % 2 else _make_low_quality_text(n))
        for n in range(60)
    ]
    labels = stored(
        "labels", "doc_id long, quality int", [(n, n % 2) for n in range(60)]
    )
    command(
        "train-quality", source=stored("docs", DOCUMENTS_SCHEMA, docs), labels=labels
    )

    crawl = [
        (1, _make_html_page(generate_prose(100, 90))),
        (2, _make_html_page(_make_low_quality_text(101))),
        (3, None),
    ]
    crawl = stored("crawl", "page_id long, html string", crawl)
    command("extract-text", source=crawl, model_path=tmp_path / "train-extractor/model")
    accepted = command(
        "filter-quality",
        source=tmp_path / "extract-text/documents",
        model_path=tmp_path / "train-quality/model",
    )
    assert accepted == [{"doc_id": 1, "text": generate_prose(100, 90)}]
    rejected = spark.read.parquet(
        str(tmp_path / "filter-quality/quarantine/low_quality")
    )
    assert {row["doc_id"]: row["text"] for row in records(rejected)} == {
        2: _make_low_quality_text(101),
        3: "",
    }


def test_chained_cleaning_jobs_produce_packed_sequences(
    tmp_path, stored, command, tokenizer
):
    item = generate_prose(9, 20)
    docs = [
        (1, generate_prose(1, 40)),
        (2, f"{generate_prose(2, 30)}\n{generate_prose(1, 40)}"),
        (3, generate_prose(1, 40).replace(" ", "  ")),
        (4, f"{generate_prose(4, 30)} {item}"),
    ]
    command("dedup-lines", source=stored("docs", DOCUMENTS_SCHEMA, docs))
    with pytest.raises(ValueError, match="its own source"):
        command("dedup-lines", source=tmp_path / "dedup-lines/documents")
    command("drop-near-duplicates", source=tmp_path / "dedup-lines/documents")
    items = stored("items", "item_id string, text string", [("a", item)])
    command(
        "decontaminate",
        source=tmp_path / "drop-near-duplicates/documents",
        benchmark=items,
    )
    (sequence,) = command("pack", source=tmp_path / "decontaminate/documents", end_id=7)

    ids = {
        1: tokenizer.encode(generate_prose(1, 40)).ids,
        2: tokenizer.encode(generate_prose(2, 30)).ids,
    }
    longer, shorter = sorted(ids, key=lambda doc_id: -len(ids[doc_id]))
    assert list(sequence["doc_ids"]) == [longer, shorter]
    packed = np.frombuffer(sequence["token_ids"], "<u4").tolist()
    assert packed == [*ids[longer], 7, *ids[shorter], 7]


def test_reporting_commands_on_single_file(stored, command, tokenizer):
    text = TEMPLATES["MIT"][0]
    source = stored(
        "files", f"{DOCUMENTS_SCHEMA}, path string", [(1, text, "a/LICENSE")]
    )

    (counts,) = command("count-tokens", source=source, sections=r"(?P<word>\s*\S+)")
    assert counts["n_tokens"] == len(tokenizer.encode(text).ids)
    assert len(counts["sections"]) == len(text.split())
    (scores,) = command("score-language", source=source, training=source)
    assert scores["n_known"] == scores["n_tokens"] == len(text.split()) + 1
    (fingerprint_row,) = command("fingerprint", source=source, k=5)
    assert fingerprint_row["fingerprint"] == OrderMinHash(k=5).signature(text)
    (license_row,) = command("scan-licenses", source=source)
    assert (license_row["license"], license_row["origin"]) == ("MIT", "own")


def test_quality_model_serialization_is_lossless(spark):
    rng = np.random.default_rng(0)
    vectors = word_vectors(table(spark, DOCUMENTS_SCHEMA, [(1, generate_prose(0, 50))]))
    model = QualityModel(vectors, Network(*rng.random((3, 4)), 0.3))
    restored = model_tables.deserialize_quality_model(
        model_tables.serialize_quality_model(spark, model)
    )
    for actual, expected in zip(restored.vectors.common, vectors.common):
        np.testing.assert_array_equal(actual, expected, strict=True)
    assert sorted(restored.vectors.sums.collect()) == sorted(vectors.sums.collect())
    assert restored.vectors.n_shards == vectors.n_shards
    np.testing.assert_equal(vars(restored.network), vars(model.network))


def test_rejects_corrupt_model_or_wrong_model_type(spark):
    corrupt_df = model_tables.serialize_content_model(
        spark, TreeModel(np.zeros(2), np.full(2, np.nan))
    )
    with pytest.raises(ValueError, match="edge_weights"):
        model_tables.deserialize_content_model(corrupt_df)
    for invalid_df in (corrupt_df, table(spark, DOCUMENTS_SCHEMA, [(1, "text")])):
        with pytest.raises(ValueError, match="no quality model"):
            model_tables.deserialize_quality_model(invalid_df)


def test_secret_rescan_skips_scanned_blobs_and_reports_same_findings(
    spark, stored, command, tmp_path
):
    # The password is a dummy test value.
    rows = [("a", "password=made-up"), ("b", "password=made-up"), ("c", "nothing")]
    history = stored("history", "path string, text string", rows)
    for n_scanned in (2, 0):
        (metrics,) = command("scan-secrets", source=history, ledger=tmp_path / "ledger")
        assert (metrics["n_blobs"], metrics["n_scanned_blobs"]) == (2, n_scanned)
        findings = records(spark.read.parquet(f"{tmp_path}/scan-secrets/secrets"))
        secret = {"kind": "assign", "start": 0, "stop": 16}
        assert {row["path"]: row["secret"] for row in findings} == {
            "a": secret,
            "b": secret,
        }


def test_mine_negatives_and_search_commands(stored, command):
    rows = [(1, [1.0], 0), (2, [1.0], 0), (3, [0.5], 1), (4, [0.1], 1)]
    vectors = stored("vectors", "vec_id long, embedding array<float>, label int", rows)
    (triplet,) = command("mine-negatives", source=vectors, anchors="vec_id = 1")
    assert list(triplet.values()) == [1, 2, 1, 3, 256 * 256, 256 * 128]

    docs = stored(
        "docs", DOCUMENTS_SCHEMA, [(n, generate_prose(n, 30)) for n in range(9)]
    )
    items = stored("items", "item_id long, text string", [(0, generate_prose(4, 20))])
    assert [
        row["doc_id"] for row in command("search", source=docs, items=items, count=1)
    ] == [4]
