"""Generate a small, fully synthetic test dataset with many edge-case rows."""

import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tagloom.functions.tags import TAGSET
from tagloom.models.model import Shape

NAN, INF = float("nan"), float("inf")
NOON = datetime(2024, 3, 1, 12, tzinfo=timezone.utc)

COMMON_WORDS = ["sho", "Sho", "ul", "ta", "lamga", "zuvem", ".", ","]
EDGE_CASE_WORDS = [
    "<unk>",
    "<UNK>",
    "<pad>",
    "<PAD>",
    "<eos>",
    "NA",
    "null",
    "é",
    "e\u0301",
    "Émo",
    "ｚ",
]
EDGE_CASE_WORDS += ["𝕒", "🙂", "a\u200bb", "Zo's", '"', "\\", "#", "%41+", "x" * 300]
SPACES = [" "] * 8 + ["  ", "\t", "\x1f", "\x0c", "\x85", "\xa0", "\u2028", "\u3000"]
FINE_TAGS = ["NN", "DT", "IN", "VB", "."]
UNIVERSAL_TAGS = ["<pad>"] + [f"U{n}" for n in range(1, 18)]


def _random_word(rng):
    rare_word = f"w{rng.randrange(90)}"
    return rng.choices(
        [rng.choice(COMMON_WORDS), rng.choice(EDGE_CASE_WORDS), rare_word], [5, 2, 3]
    )[0]


def _random_text(rng, n_words):
    return "".join(_random_word(rng) + rng.choice(SPACES) for _ in range(n_words))


def _ids(rng, count):
    """Return increasing IDs with gaps, ranging from negative values to above 2**53."""
    ids = sorted(rng.sample(range(-count, 4 * count), count))
    return [n if i < 0.7 * count else n + 2**60 for i, n in enumerate(ids)]


def _with_ids(rng, rows):
    return [(row_id, *row) for row_id, row in zip(_ids(rng, len(rows)), rows)]


def token_rows(rng):
    rows = [(None, "orphan", None, "O"), ("Sentence: 0", None, None, None)]
    for n in [*range(1, 61), 10, 2]:
        for pos in range(150 if n == 12 else rng.randint(1, 8)):
            key = f"Sentence: {n}" if pos == 0 and n != 33 else None
            word = rng.choices([_random_word(rng), None, "", " a "], [30, 2, 1, 1])[0]
            tags = [
                rng.choice(FINE_TAGS),
                rng.choice(["'", "``", "(", "LRB", None]),
                "nn",
            ]
            rows.append(
                (
                    key,
                    word,
                    rng.choices(tags, [40, 10, n != 12])[0],
                    rng.choice(["O", None]),
                )
            )
        rows += [(None, None, None, None)] * (40 if n == 15 else 0)
    rows += [(key, "sho", "DT", "O") for key in ("", "Sentence: 1 ", "ｚ", "𝕒")]
    rows += [("Sentence: 11", "only-here", "NN ", "O")]
    return "row_id sentence_key word pos_tag entity_tag", _with_ids(rng, rows)


def csv_files(rng):
    header = "Sentence #,Word,POS,Tag"
    valid = [
        ",orphan,NN,O",
        "Sentence: 1,Café,NN,O",
        ',",",",",O',
        ',"""",``,O',
        "",
        ",,,",
    ]
    valid += [
        '"Sentence: 2", NA ,"",',
        ',"a""""b",#,\\',
        "Sentence: 1,a\rb\x85,VB,O",
        ',"""""",.,O',
    ]
    # Deliberately corrupted lines.
    malformed = [
        ',",NN,O',
        ',a"b,NN,O',
        ',"a"b,NN,O',
        ",few",
        ",too,many,fields,here",
        " ",
        ',a,NN,"',
    ]
    deliveries = [
        ("a.csv", 0, "\n".join([header, *valid, *malformed, ",last,NN,O"])),
        ("a.csv", -1, "\r\n".join([header, *valid, ""])),
        ("b.csv", 0, "\n".join([header, *valid, ""])),
        (
            "b.csv",
            0,
            "\r\n".join(
                [header, "Sentence: 2,new,NN,O", *malformed, "Sentence: 7,x,.,O"]
            ),
        ),
        ("c.csv", 0, "\n".join([header, *valid])),
        ("c.csv", 5, header),
        ("d.csv", 0, ""),
        ("e.csv", 0, "\n".join(["", *valid, header])),
        ("cut short.csv", 0, f"{header}\r\nSentence: 1,a,DT,O\r\n\r"),
        *(
            ("f.csv", rng.randrange(3), f"{header}\nSentence: {n},v{n},NN,O\n")
            for n in range(6)
        ),
    ]
    rows = [
        (name, NOON + timedelta(days), text.encode("latin-1"))
        for name, days, text in deliveries
    ]
    return "delivery_id file_name exported_at file_bytes", _with_ids(rng, rows)


def treebank_lines(rng):
    # Deliberately corrupted lines.
    malformed = ["two\tfields", "a\t\tNN", "a\tU1\tNN\textra", "\tU1\tNN", "word"]
    rows = []
    for name, split, size in [
        ("t 1.tsv", "train", 300),
        ("_v", "valid", 60),
        ("é/+%", "test", 60),
    ]:
        for _ in range(size):
            fine_tag = rng.choice(FINE_TAGS + ["<pad>", "<unk>", split])
            line = f"{_random_word(rng)}\t{rng.choice(UNIVERSAL_TAGS[:5])}\t{fine_tag}"
            variants = [
                line,
                f" {line}\xa0\t",
                f"two {line}",
                "",
                "\t\x1f",
                rng.choice(malformed),
            ]
            rows.append((name, split, rng.choices(variants, [60, 5, 2, 18, 4, 3])[0]))
    rows += [("blank.tsv", "train", ""), ("t 1.tsv", "train", "late\tU1\tNN")]
    return "line_id file_name split_name line_text", _with_ids(rng, rows)


def tagged_sentences(rng):
    rows = [("train", ["<PAD>", "sho", "<unk>"], ["U1"] * 3, ["NN", "<pad>", "DT"])]
    for _ in range(420):
        split, n = rng.choices(["train", "valid", "test"], [5, 4, 1])[0], rng.randint(
            1, 6
        )
        fine_tags = rng.choices(FINE_TAGS * 6 + ["<pad>", split], k=n)
        rows.append(
            (
                split,
                [_random_word(rng) for _ in range(n)],
                rng.choices(UNIVERSAL_TAGS, k=n),
                fine_tags,
            )
        )
    for split in ("train", "test"):
        rows += [
            (split, None, ["U1"], ["RARE"]),
            (split, [], [], []),
            (split, ["a"], None, None),
        ]
        rows += [
            (split, ["a b", ""], ["U1"], ["NN"] * 3),
            (split, ["", " "], ["U1"] * 2, ["NN"] * 2),
        ]
    rows += [("train", ["sho"] * 90, ["U2"] * 90, ["DT"] * 90), *rows[:5]]
    return "sentence_id split_name tokens ud_tags ptb_tags", _with_ids(rng, rows)


def corpus_lines(rng):
    files = [("big one.txt", "train")] * 3 + [
        (".b=1", "train"),
        ("ü*", "test"),
        ("part-1-x", "test"),
    ]
    rows = [
        (*rng.choice(files), _random_text(rng, rng.choice([0, 3, 9, 14])))
        for _ in range(300)
    ]
    rows += [
        ("blank.txt", "test", ""),
        ("mark.txt", "train", "\ufeffsho"),
        (".b=1", "train", " \t"),
    ]
    return "line_id file_name split_name line_text", _with_ids(rng, rows + rows[:3])


def vector_lines(rng):
    def make_line(word, first="0.5", count=99):
        return " ".join(
            [word, first, *(f"{rng.gauss(0, 0.5):.4f}" for _ in range(count))]
        )

    lines = [
        "12 100",
        "",
        "alone",
        make_line(""),
        make_line("short", count=98),
        make_line("long", count=100),
    ]
    lines += [
        make_line(word)
        for word in [*COMMON_WORDS, "sho", "<pad>", "<unk>", "é", "a\tb", "w1", "w2"]
    ]
    lines += [
        make_line("ul", invalid)
        for invalid in ["nan", "inf", "0,5", "1e999", "1e39", "0x1", "1f", "", "."]
    ]
    lines += [
        make_line(f"w{n}", valid)
        for n, valid in enumerate(["+1", "-.5", "5.", "1E-3", "1e-60"], 10)
    ]
    lines += [
        make_line("ta") + "  ",
        make_line("w20") + "\t",
        " " + make_line("w21"),
        make_line("w22", "٣"),
    ]
    return "line_id line_text", _with_ids(rng, [(text,) for text in lines])


def documents(rng):
    texts = [
        "\n".join(_random_text(rng, rng.randrange(7)) for _ in range(3))
        for _ in range(120)
    ]
    texts += [None, "", "\n", " \n\n", "a\r\nb\n", texts[0]]
    return "doc_id text", _with_ids(rng, [(text,) for text in texts])


def tag_requests(rng):
    payloads = [(_random_text(rng, rng.randrange(8)), None) for _ in range(30)]
    payloads += [
        (None, None),
        ("", None),
        ("ignored", []),
        (None, ["A b", "", "<UNK>", "<pad>"]),
    ]
    payloads += [("Zo's 3.5 a_b-c ’d ''e '\n", None)]
    timestamps = [
        None,
        NOON,
        NOON + timedelta(hours=12),
        NOON + timedelta(hours=12, microseconds=-1),
    ]
    timestamps += [datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=timezone.utc)]
    rows = _with_ids(
        rng,
        [(rng.choice(timestamps), rng.choice([None, "", "web"]), *p) for p in payloads],
    )
    return (
        "request_id sent_at source_name raw_text tokens",
        rows + rows[:4] + [rows[5]] * 15,
    )


def prose_requests(rng):
    fragments = """( " ' ) . ... , 's n'k klm m 12 𝟙 @ :// - -- Hr. won'k 'titu sho é 𝕒""".split()

    def make_chunk():
        return "".join(rng.choices(fragments, k=rng.randint(1, 6))) + rng.choice(SPACES)

    texts = ["".join(make_chunk() for _ in range(20)) for _ in range(60)]
    texts += [None, "", " \n", "(" * 40 + "x" + ".,)" * 30]
    rows = _with_ids(rng, [(text,) for text in texts])
    return "request_id raw_text", rows + rows[:3]


def sample_requests(rng):
    requests = [
        (rng.choice([None, 7, -7]), n) for n in [None, 0, -3, 1, 600, 40, 40, 40, 257]
    ]
    rows = _with_ids(rng, requests)
    return "sample_id draw_key n_words", rows + rows[:5]


def scored_sentences(rng):
    def make_logits():
        typical = [rng.choice([0.0, 2.5, rng.gauss(0, 1)]) for _ in range(18)]
        edge_cases = [
            [],
            typical[:17],
            [NAN, *typical[1:]],
            [*typical[1:], -INF],
            [INF] * 18,
            [-0.0, *[0.0] * 17],
        ]
        shifted = [score + rng.choice([1000, -1000]) for score in typical]
        return rng.choices([typical, shifted, rng.choice(edge_cases)], [6, 1, 2])[0]

    def make_sentence(n):
        gold_ids = rng.choices([0, 0, 1, 2, 3, 17, 18, -1, 2**40], k=n)
        return (
            rng.choices([0, 1, 2, 5, -1, 10**10], k=n),
            gold_ids,
            [make_logits() for _ in range(n)],
        )

    sentences = [make_sentence(rng.randrange(7)) for _ in range(60)]
    for n in range(3):
        word_ids, gold_ids, logits = make_sentence(5)
        sentences.append(
            [
                None if k == n else field
                for k, field in enumerate((word_ids, gold_ids, logits))
            ]
        )
        sentences.append(
            [
                field[:3] if k == n else field
                for k, field in enumerate((word_ids, gold_ids, logits))
            ]
        )
    sentences += [(None, None, None), ([1, 1], [0, 0], [[0.0] * 18] * 2)]
    rows = _with_ids(
        rng, [(rng.choice([1, 1, 2, 2**40]), rng.randrange(3), *s) for s in sentences]
    )
    return "score_id eval_id batch_no word_nos gold_nos logits", rows + rows[:9]


def batch_log(rng):
    rows = []
    for run_id in range(12):
        model_kind = ("language", "one_way")[run_id % 2]
        for epoch in range(1, rng.randint(2, 5)):
            for split in rng.sample(["train", "valid", "test"], rng.randint(1, 3)):
                for batch in range(rng.randint(1, 3)):
                    losses = [
                        0.5,
                        0.5 - 1e-11,
                        rng.random(),
                        None,
                        rng.choice([NAN, INF, -INF]),
                    ]
                    start = NOON + timedelta(seconds=rng.uniform(0, 200))
                    end = rng.choice(
                        [None, start + timedelta(seconds=rng.uniform(-300, 90))]
                    )
                    metrics = rng.choices(losses, [6, 6, 3, 1, 1])[0], rng.choice(
                        [None, NAN, 0.5, 0.7]
                    )
                    rows.append(
                        (
                            run_id,
                            model_kind,
                            epoch,
                            split,
                            batch,
                            rng.choice([0, 7, 90, 90]),
                            *metrics,
                            start,
                            end,
                        )
                    )
    batch = "run_id model_kind epoch_no split_name batch_no"
    return f"{batch} n_tokens loss accuracy started_at ended_at", rows + rows[::5]


_CASED_WORDS = [*COMMON_WORDS, "<eos>", "<pad>", "é", "w1", "w2", "<unk>"]
_LOWER_WORDS = [
    "<unk>",
    "<pad>",
    *dict.fromkeys(map(str.lower, COMMON_WORDS)),
    "émo",
    "'s",
    "w1",
]
_MODELS = {
    "csv_tagger": ({"word": _CASED_WORDS, "tag": TAGSET}, 1, False),
    "bi_tagger": (
        {"word": _LOWER_WORDS, "tag": ["<pad>", *FINE_TAGS], "ud_tag": UNIVERSAL_TAGS},
        2,
        True,
    ),
    "word_lm": ({"word": _CASED_WORDS}, 1, False),
    "trial_damaged": ({"word": _LOWER_WORDS, "tag": FINE_TAGS}, 2, True),
}


def checkpoint_vocab(rng):
    rows = [
        (model, name, *entry)
        for model, (vocabs, _, _) in _MODELS.items()
        for name, entries in vocabs.items()
        for entry in enumerate(entries)
    ]
    return "model_name list_name entry_no entry_text", rows


def _corrupt_tensor_row(model, slot, tensor, row_no, vals):
    if model != "trial_damaged":
        return [(model, slot, tensor, row_no, vals)]
    if (
        tensor == "l1.bwd.b_hh"
        or tensor.startswith("l1.fwd")
        or (tensor, row_no)
        == (
            "embedding",
            2,
        )
    ):
        return []
    corrupted_vals = {
        "l0.fwd.w_ih": vals[1:],
        "l0.bwd.w_ih": [NAN, *vals[1:]],
        "out.weight": [-INF] * len(vals),
    }
    vals = corrupted_vals.get(tensor, vals) if row_no == 1 else vals
    return [(model, slot, tensor, row_no + (tensor == "out.bias"), vals)]


def checkpoint_rows(rng):
    np_rng = np.random.default_rng(rng.randrange(1000))
    rows = [
        ("word_lm", "meta", name, 0, [v])
        for name, v in [("epoch", 2), ("step", 40), ("loss", 3)]
    ]
    rows += [
        ("trial_bare", "weight", "out.bias", 0, [1.0]),
        ("trial_meta", "meta", "epoch", 0, [1]),
    ]
    for model, (vocabs, n_layers, bidirectional) in _MODELS.items():
        n_classes = len(vocabs.get("tag", vocabs["word"]))
        shape = Shape(len(vocabs["word"]), n_classes, 3, 2, n_layers, bidirectional)
        for tensor, size in shape.tensors().items():
            slots = {"weight": np_rng.normal(0, 1.2, size)}
            if model == "word_lm":
                slots |= {
                    "adam_m": np_rng.normal(0, 0.01, size),
                    "adam_v": np_rng.uniform(0, 1e-3, size),
                }
            for slot, matrix in slots.items():
                for row_no, vals in enumerate(matrix.tolist()):
                    rows += _corrupt_tensor_row(model, slot, tensor, row_no, vals)
    return "model_name slot_name tensor_name row_no vals", rows


def token_rules(rng):
    rules_by_kind = {
        "prefix": "( \" '",
        "suffix": ") \" ' . ... , 's n'k",
        "unit": "klm m",
        "address": "@ ://",
        "infix": "- --",
    }
    rows = [
        (kind, text, None)
        for kind, texts in rules_by_kind.items()
        for text in texts.split()
    ]
    special_cases = (["Hr."], ["wo", "n'k"], ["'t", "itu"], ["'s"])
    return "rule_kind rule_text pieces", rows + [
        ("special", "".join(p), p) for p in special_cases
    ]


_BUILDERS = (
    token_rules,
    token_rows,
    csv_files,
    treebank_lines,
    tagged_sentences,
    corpus_lines,
    vector_lines,
    documents,
    tag_requests,
    prose_requests,
    sample_requests,
    scored_sentences,
    batch_log,
    checkpoint_vocab,
    checkpoint_rows,
)
_NARROW_TYPES = {
    **dict.fromkeys(["n_words", "batch_no", "epoch_no", "n_tokens"], pa.int32()),
    "vals": pa.list_(pa.float32()),
    "logits": pa.list_(pa.list_(pa.float32())),
}


def write_all(output_dir, seed=0):
    """Write every table to Parquet, with its rows in random order."""
    for build in _BUILDERS:
        rng = random.Random(f"{build.__name__} {seed}")
        column_names, rows = build(rng)
        rng.shuffle(rows)
        columns = {
            name: pa.array(values, _NARROW_TYPES.get(name))
            for name, values in zip(column_names.split(), zip(*rows))
        }
        pq.write_table(pa.table(columns), f"{output_dir}/{build.__name__}.parquet")
