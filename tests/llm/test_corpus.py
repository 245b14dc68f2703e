"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
import re
import timeit
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from encore.llm import bpe, chat, fingerprint, language, lines, matrices, near_copies, packing, vectors, warc
from encore.llm.blocks import text_blocks
from encore.llm.vocab import Vocabulary, in_tokenizer_dir

needs_vocabularies = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def documents(spark, texts):
    """Documents with an extra column whose name clashes with the operators' own."""
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, rank string")


def test_line_runs_match_brute_force(spark):
    rng = random.Random(5)
    parts = ["a b c", "d", "e f g h", "", "x y z w v", "q r"]
    line = lambda: rng.choice(parts) + (str(rng.randint(0, 60)) if rng.random() < 0.25 else "")
    texts = [None if i == 3 else "\n".join(line() for _ in range(rng.randint(0, 30))) for i in range(120)]
    places = defaultdict(list)
    split = {d: [x for x in t.split("\n") if x.strip()] for d, t in enumerate(texts) if t is not None}
    for d, ls in split.items():
        for i in range(len(ls)):
            for j in range(i, len(ls)):
                words = [len(x.split()) for x in ls[i : j + 1]]
                if sum(words) >= 12:
                    places[tuple(ls[i : j + 1])].append((d, i, j + 1))
                if sum(words[1:-1]) >= 12:
                    break
    gone = defaultdict(set)
    for found in places.values():
        for d, i, j in sorted(found)[1:]:
            gone[d].update(range(i, j))
    want = {d: "\n".join(x for i, x in enumerate(ls) if i not in gone[d]) for d, ls in split.items()} | {3: None}
    written = lambda text: text and "\n".join(x for x in text.split("\n") if x.strip())
    got = {r.doc_id: written(r.text) for r in lines.remove_repeated_lines(documents(spark, texts), 12).collect()}
    assert got == want
    assert lines.remove_repeated_lines(documents(spark, [])).count() == 0


def test_blank_lines_are_no_passage(spark):
    passage = "\n\n".join("one two three four" for _ in range(3))
    texts = ["a" + "\n" * 60 + "b", "c" + "\n" * 60 + "d", " " * 70, " " * 70, f"x\n{passage}\n\ny", f"\n{passage}\n \n", f"e\n\n{passage}\n\nf"]
    rows = [(i, t, i, "kept") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lines_removed long, spans string")
    got = {r.doc_id: (r.text, r.lines_removed, r.spans) for r in lines.remove_repeated_lines(df, 12).collect()}
    assert got == {i: (t, 0, "kept") for i, t in enumerate(texts[:5])} | {5: ("", 8, "kept"), 6: ("e\n\nf", 6, "kept")}


def test_archives_store_each_payload_once(spark, tmp_path):
    payloads = [b"", b"same", b"same", None, b"\xff\r\n\r\nWARC/1.1\r\n", b"same", "é".encode()]
    rows = [(i, f"http://x/{i}\n" if i else None, p) for i, p in enumerate(payloads)]
    records = spark.createDataFrame(rows, "record_id long, uri string, payload binary")
    warc.write_archives(warc.mark_revisits(records, min_bytes=1), str(tmp_path / "warc"))
    read = warc.read_archives(spark, str(tmp_path / "warc"))
    got = {r.record_id: (r.record_type, r.refers_to, r.payload) for r in read.collect()}
    assert got[1] == ("revisit", 5, None) and got[2] == ("revisit", 5, None) and got[5] == ("response", None, b"same")
    assert got[4][2] == payloads[4] and got[0][0] == got[3][0] == "response"
    for r in warc.payload_sizes(read).collect():
        payload = payloads[r.record_id] or b""
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())


@needs_vocabularies
def test_encoding_equals_the_tokenizer_library(spark):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    parts = ["a", "the", "ing", " ", "\n", "é", "É", "ΑΣ ", "<|endoftext|>", "'s", "'S", "12", "!?", "aaaaaaa", "😀", "中文", "̀", "\x85", "\x1c", "İ", "՘"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(500))]
    path = in_tokenizer_dir("word_bpe_49k.json")
    library, vocab = Tokenizer.from_file(path), Vocabulary.load(path)
    for r in bpe.decode(bpe.encode(documents(spark, texts), vocab), vocab).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids
        assert r.text == library.decode(ids, skip_special_tokens=False)


def test_conversations_read_back(spark):
    rng = random.Random(2)
    parts = ["### ", "</turn>", "\\", "\n", "#", "### user: ", "a", ": ", "$1", "😀", " "]
    rows = [(c, t, rng.choice(["user", "assistant", "</turn>"]), "".join(rng.choices(parts, k=rng.randint(0, 9)))) for c in range(300) for t in range(3)]
    rows += [(300, None, None, None), (300, 1, "assistant", "b"), (300, 1, "assistant", "b")]
    rows += [(301, i, role, ": c") for i, role in enumerate(["a: b", ":", "a：b", "%3A", "%253A:", "\\: ### "])]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    want = defaultdict(list)
    for c, _, role, text in rows:
        want[c].append((role or "", text or ""))
    formatted = chat.format_conversations(turns)
    got = formatted.select("conv_id", chat.read_turns(formatted.formatted).alias("turns")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got} == want
    learned = {c: "".join(text for role, text in said if role == "assistant") for c, said in want.items()}
    for r in formatted.collect():
        spans = [r.formatted[s.start - 1 : s.start - 1 + s.length] for s in r.loss_spans]
        assert re.sub(r"\\(\\*(?:### |</turn>))", r"\1", "\0".join(spans)).replace("\0", "") == learned[r.conv_id]
    for r in chat.conversation_digests(formatted).collect():
        text = learned[r.conv_id]
        assert (r.loss_chars, r.loss_sha256) == (len(text), hashlib.sha256(text.encode()).hexdigest())


def test_fingerprints_follow_edits(spark):
    df = spark.createDataFrame([("a b. c\nd e\nf", "d e", "f\na b. c")], "whole string, part string, rest string")
    whole, rest = fingerprint.fingerprint(df.whole), fingerprint.fingerprint(df.rest)
    row = df.select(
        (fingerprint.delete(whole, df.part) == rest).alias("deleted"), (fingerprint.insert(rest, df.part) == whole).alias("inserted"),
        fingerprint.likeness(whole, whole).alias("same"), (whole == rest).alias("equal"),
    ).first()
    assert row.deleted and row.inserted and row.same == 1 and not row.equal


def assert_near(spark, pairs):
    """The likeness of each (text, text, true share) is within three standard errors."""
    df = spark.createDataFrame(pairs, "one string, two string, share double")
    near = fingerprint.likeness(fingerprint.fingerprint(df.one), fingerprint.fingerprint(df.two))
    for r in df.select("share", near.alias("near")).collect():
        assert abs(r.near - r.share) <= 0.6 * (1 - r.share)


def own_sentences(name, n):
    return "".join(f"{name}{i}. " for i in range(n))


def test_likeness_counts_repeated_sentences(spark):
    same = own_sentences("a", 40)
    assert_near(spark, [("x. " * 60 + same, "x. " * 20 + same, 0.75), (same + "x. " * 40, same + "y. " * 40, 0.5)])


def test_likeness_holds_for_very_long_texts(spark):
    half = own_sentences("a", 20_000)
    assert_near(spark, [(half + own_sentences("b", 20_000), half, 2 / 3)])


@pytest.mark.parametrize("lengths", [{}, {2048: 10**9, 1: 5}, {1025: 10**6, 1023: 10**6}, {n: 1 + n % 7 for n in range(1, 2049)}])
def test_plans_place_every_piece_with_little_waste(lengths):
    placed, sequences = Counter(), 0
    for items, count in packing.plan_sequences(lengths):
        assert sum(items) <= 2048 and count > 0
        sequences += count
        for n in items:
            placed[n] += count
    assert placed == lengths
    assert sequences <= 1.02 * sum(n * c for n, c in lengths.items()) / 2048 + 1


@needs_vocabularies
def test_long_white_space_is_encoded_as_the_library_does(spark):
    from tokenizers import Tokenizer

    path = in_tokenizer_dir("byte_bpe_50k.json")
    library, encoder = Tokenizer.from_file(path), packing.TokenEncoder(Vocabulary.load(path))
    space = " " * 1_100_000
    for text in (space, f"a{space}b", f"{space}<|endoftext|>x", "\n" * 1_100_000 + "'s", "\u3000" * 12_000 + "é" + " \t" * 9_000 + "\n1"):
        assert encoder.encode(text) == library.encode(text, add_special_tokens=False).ids


@needs_vocabularies
def test_packed_sequences_hold_whole_documents(spark):
    vocab = Vocabulary.load(in_tokenizer_dir("byte_bpe_50k.json"))
    texts = [None, "", "a b", "a b", "word " * 5000, *("w " * n for n in range(1, 400, 7))]
    sequences, tokens = defaultdict(list), Counter()
    for r in packing.pack_documents(documents(spark, texts), vocab).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        tokens[r.doc_id] += r.length
    for places in sequences.values():
        assert [o for o, _ in sorted(places)] == np.cumsum([0, *(n for _, n in sorted(places))])[:-1].tolist()
    encoder, rows, found = packing.TokenEncoder(vocab), Counter(), defaultdict(dict)
    for r in matrices.packed_matrices(documents(spark, texts), vocab).collect():
        ids, positions = np.frombuffer(r.input_ids, "<u4"), np.frombuffer(r.position_ids, "<u2")
        for doc_id, start, a, b in zip(r.doc_ids, r.starts, r.cu_seqlens, r.cu_seqlens[1:]):
            rows[doc_id] += b - a
            found[doc_id][start] = ids[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
    assert rows == tokens and set(tokens) == set(range(len(texts)))
    for doc_id, text in enumerate(texts):
        assert sum((found[doc_id][start] for start in sorted(found[doc_id])), []) == [*encoder.encode(text or ""), 0]


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 16))
    rows = [(i, (centres[i % 20] + rng.normal(size=16) * 0.05).tolist(), i % 2) for i in range(300)]
    rows += [(300, None, 1), (301, [0.0] * 16, 1), (302, rows[0][1], None), (303, rows[0][1], 0), (304, [float("nan")] * 16, 0)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if i < 300 or i == 303}
    label = {i: x for i, _, x in rows}
    links = {i: sum(i != j and label[i] == label[j] and unit[i] @ unit[j] >= 0.98 for j in unit) for i in unit}
    got = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: r.n_links for r in got} == {i: links.get(i, 0) for i, _, _ in rows}


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(8)
    words = {"one": "the and of tion ing with that".split(), "two": "der und keit schen mit auf zu".split()}
    rows = [(i, " ".join(rng.choices(words[k], k=12)), k) for i in range(200) for k in ["one" if i % 2 else "two"]]
    models = language.learn(spark.createDataFrame(rows[:150], "doc_id long, text string, lang string"))
    tests = spark.createDataFrame([*rows[150:], (900, None, None), (901, "12 ! ½ ² ① Ⅷ", None)], "doc_id long, text string, lang string")
    got = language.identify(tests, models).collect()
    assert all(r.lang_pred == (r.lang or "und") and r.accepted == (r.lang is not None) for r in got)


def test_letter_runs_are_found_about_as_fast_as_words():
    text = "one2two _three_ \u4e00\u4e8c \u00bd cup\u0e01\u0e31 na\u00efve x\u00b2y " * 2000  # made up for the test
    runs = ["".join(run) for letters, run in itertools.groupby(text, str.isalpha) if letters]
    assert language.letter_runs(text) == runs
    plain = "words of letters alone, " * 20_000
    least = [min(timeit.repeat(lambda: find(plain), number=1, repeat=5)) for find in (language.letter_runs, re.compile(r"\w+").findall)]
    assert least[0] < 8 * least[1]


def test_texts_unlike_all_languages_are_rejected(spark):
    """Also where a language has a single document, which sets no bound of its own."""
    rng = random.Random(9)
    words = "the and of tion ing with that".split()
    rows = [(i, " ".join(rng.choices(words, k=12)), "one") for i in range(100)] + [(100, "zu auf mit schen", "two")]
    models = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert np.isfinite(models.bounds).all()
    tests = spark.createDataFrame([(0, "the and with that"), (1, "qxj vvkq jjxw qqq")], "doc_id long, text string")
    assert {r.doc_id: r.accepted for r in language.identify(tests, models).collect()} == {0: True, 1: False}


def test_near_copies_match_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", "", "one two", "one two"]
    for _ in range(25):
        base = [str(rng.randint(0, 9**6)) for _ in range(80)]
        for edits in (0, 0, 1, 2, 6):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(80)] = "x"
            texts.append(" ".join(copy))
    bags = [Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) for w in ((t or "").split() for t in texts)]
    group = list(range(len(texts)))
    for i, a in enumerate(bags):
        for j in range(i):
            if sum((a & bags[j]).values()) >= 0.8 * sum((a | bags[j]).values()):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = near_copies.near_copies(documents(spark, texts)).collect()
    assert {r.doc_id: r.group_id for r in got} == dict(enumerate(group))


def test_blocks_are_never_empty():
    for texts in (["a" * 6, "b" * 8], ["a" * 6, "b" * 80], ["a", None], [None], ["a" * 10, ""], []):
        batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
        blocks = [part for _, part in text_blocks(batch, "text", 10)]
        assert all(blocks) and [t for part in blocks for t in part] == texts


@needs_vocabularies
def test_matrices_of_a_batch_that_ends_past_a_block(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_BYTES", 10)
    vocab = Vocabulary.load(in_tokenizer_dir("byte_bpe_50k.json"))
    texts = ["one", "two three", "four five six seven"]
    rows = matrices.packed_matrices(documents(spark, texts).coalesce(1), vocab, capacity=16).collect()
    assert sorted(d for r in rows for d in r.doc_ids) == [0, 1, 2]


@needs_vocabularies
def test_packing_a_batch_that_ends_past_a_block(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_BYTES", 10)
    vocab = Vocabulary.load(in_tokenizer_dir("byte_bpe_50k.json"))
    packed = packing.pack_documents(documents(spark, ["one", "two three", "four five six seven"]).coalesce(1), vocab, capacity=16)
    assert sorted((r.doc_id, r.piece, r.start) for r in packed.collect()) == [(0, 0, 0), (1, 0, 0), (2, 0, 0)]
