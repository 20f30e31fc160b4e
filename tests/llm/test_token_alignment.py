"""Tokenizer alignment against a plain version that walks over every byte offset."""

import os
import random
from collections import Counter

import pytest

from casametrics.llm import token_alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
A_FILE, B_FILE = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")

#: Empty and blank texts, runs of white space, special tokens as text, long characters, U+2581 itself and one long word.
TEXTS = [None, "", " ", "one", "  two  words \n\n", "a <|endoftext|> b <s> </s>", "漢字 é ß 🙂 naïve", "a ▁ b", "x" * 5000, "Señor\tÜber\x00nul", "it's 1234567 'tis", "a\r\n b"]


def _byte_of():
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [x for x in range(256) if x not in shown]
    return {chr(x): x for x in shown} | {chr(256 + k): x for k, x in enumerate(hidden)}


@pytest.fixture(scope="module")
def plain_version():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b, byte_of = Tokenizer.from_file(A_FILE), SentencePieceProcessor(model_file=B_FILE), _byte_of()
    a.encode_special_tokens = True

    def groups(text):
        if not text:
            return []
        a_found = [(x, bytes(byte_of[c] for c in a.id_to_token(x))) for x in a.encode(" " + text, add_special_tokens=False).ids]
        b_found = []
        for x in b.encode(text):
            piece = b.id_to_piece(x)
            b_found.append((x, bytes([int(piece[3:5], 16)]) if b.is_byte(x) else piece.replace("▁", " ").encode()))
        whole = (" " + text).encode()
        if any(b"".join(t for _, t in side) != whole for side in (a_found, b_found)):
            return []
        sides = []
        for side in (a_found, b_found):
            ends, at = {}, 0
            for number, token in side:
                at += len(token)
                ends[at] = number
            sides.append(ends)
        shared = sorted(set(sides[0]) & set(sides[1]))
        return [tuple([n for at, n in side.items() if low < at <= high] for side in sides) for low, high in zip([0, *shared], shared, strict=False)]

    return groups


def test_groups_and_counts_match_the_plain_version(spark, plain_version):
    words = "river Stone cloud-amber fields, north candlelight éclair 42 windowpane unhappily .".split()
    texts = TEXTS + [" ".join(random.Random(k).choices(words, k=50)) for k in range(40)] + ["one", "one"]
    rows = [(k, t, 5) for k, t in enumerate(texts)] + [(None, "no id", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a int").repartition(3)
    aligned = token_alignment.align_tokens(docs, A_FILE, B_FILE)
    found = {r.doc_id: r for r in token_alignment.score_links(aligned, token_alignment.count_links(aligned)).collect()}
    assert len(found) == len(rows)
    expected = {k: plain_version(t) for k, t, _ in rows}
    counts = Counter((a[-1], b[-1]) for groups in expected.values() for a, b in groups)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for key, groups in expected.items():
        row, links = found[key], [(a[-1], b[-1]) for a, b in groups]
        assert row.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert (row.n_a, row.n_b, row.n_groups) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        assert row.count_sum == sum(counts[x] for x in links)
        assert row.n_best == sum(counts[x] == most[x[1]] for x in links)
    assert not expected[7] and expected[5] and any(len(a) > 1 for a, _ in expected[6])


def test_a_full_cache_of_windows_changes_nothing(plain_version, monkeypatch):
    monkeypatch.setattr(token_alignment, "CACHED_WINDOWS", 3)
    aligner = token_alignment.Aligner(A_FILE, B_FILE)
    for part in (TEXTS[3:7], TEXTS[5:], TEXTS[3:]):
        for text, (_, _, n_groups, groups, _) in zip(part, aligner.align([x or "" for x in part]), strict=True):
            assert n_groups == len(plain_version(text))
            assert groups.count("|") == n_groups


def test_tables_without_tokens(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    for rows in (docs, docs.limit(0)):
        aligned = token_alignment.align_tokens(rows, A_FILE, B_FILE)
        scored = token_alignment.score_links(aligned, token_alignment.count_links(aligned)).collect()
        assert all(tuple(r)[1:] == (0, 0, 0, "", 0, 0) for r in scored)


def test_words_are_aligned_as_in_whole_texts(plain_version):
    aligner, pick = token_alignment.Aligner(A_FILE, B_FILE), random.Random(3)
    marks = [" ", " ", "  ", "▁", "\n", "\t", "\x1c", "　", "\xa0", "x", "word", "Über", "!", "'s", "12", "<s>", "漢", "\x00"]
    texts = ["".join(pick.choices(marks, k=pick.randrange(1, 12))) for _ in range(3000)]
    for text, (n_a, n_b, n_groups, groups, links) in zip(texts, aligner.align(texts), strict=True):
        expected = plain_version(text)
        assert groups == ";".join("|".join(",".join(map(str, side)) for side in group) for group in expected), repr(text)
        assert (n_a, n_b, n_groups) == (sum(len(a) for a, _ in expected), sum(len(b) for _, b in expected), len(expected))
        assert len(links) == 8 * n_groups


def test_a_repeated_word_is_encoded_once():
    aligner, encoded = token_alignment.Aligner(A_FILE, B_FILE), []
    model = aligner.b

    class Watched:
        def encode(self, texts, **options):
            encoded.extend(texts)
            return model.encode(texts, **options)

    aligner.b = Watched()
    aligner.align(["river stone cloud " * 1000, "stone river"])
    assert sorted(encoded) == ["cloud", "cloud ", "river", "stone"]
