"""Token alignment against a plain re-computation with both tokenizer libraries."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from made_up import ODD, documents, sentence
from tokenizers import Tokenizer

from strata.llm import alignment

# Made up for the test: special tokens' strings, repeated spaces, other scripts, the space mark, bytes without a piece.
TEXTS = [
    "Plain words, and <|endoftext|> or </s> as text.", "  two  spaces\n\n\ttab ", " ", "x", "naïve café 漢字 \U0001f600\U0001f600",
    "a ▁ mark", "\u0000 zero", "don't we'll 12,345.67", "Plain words, and more words.", sentence(7, 30), sentence(7, 30),
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def sides(files):
    content = [open(path, "rb").read() for path in files]
    return alignment.ByteLevelTokens(content[0]), alignment.PieceTokens(content[1])


def expected(rows, files, sides):
    """The same figures from each text as a whole, one pair of tokens at a time."""
    byte_level = Tokenizer.from_file(files[0])
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=files[1])
    found, counts = [], Counter()
    for doc_id, text in rows:
        groups, a, b = [], [], []
        if text:
            a, b = byte_level.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
            whole = (" " + text).encode()
            if any(b"".join(side.bytes[i] for i in ids) != whole for side, ids in zip(sides, (a, b))):
                a, b = [], []
        i = j = end_a = end_b = 0
        group = ([], [])
        while i < len(a) or j < len(b):
            if end_a <= end_b:
                group[0].append(a[i])
                end_a, i = end_a + len(sides[0].bytes[a[i]]), i + 1
            else:
                group[1].append(b[j])
                end_b, j = end_b + len(sides[1].bytes[b[j]]), j + 1
            if end_a == end_b:
                groups.append(group)
                group = ([], [])
        links = [(x[-1], y[-1]) for x, y in groups]
        counts.update(links)
        found.append((doc_id, len(a), len(b), groups, links))
    highest = Counter()
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    out = []
    for doc_id, n_a, n_b, groups, links in found:
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out.append((
            doc_id, n_a, n_b, len(groups), len(links), sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        ))
    return sorted(out, key=repr)


def test_alignment_equals_plain_recomputation(spark, files, sides, tmp_path):
    rows = ODD + list(enumerate(TEXTS)) + [(None, "no id"), (3, "x")]
    documents(spark, rows, "tokens_a long, n_a double, text_ int, groups_sha256 string").write.parquet(f"{tmp_path}/documents.parquet")
    got = alignment.document_token_alignment(spark, str(tmp_path), *files)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, got.collect()), key=repr) == expected(rows, files, sides)


def test_no_documents_give_no_rows(spark, files, tmp_path):
    documents(spark, [(1, "x")]).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert alignment.document_token_alignment(spark, str(tmp_path), *files).collect() == []


def test_groups_cover_the_same_bytes(spark, files, sides):
    content = [open(path, "rb").read() for path in files]
    for row in alignment.align_tokens(documents(spark, list(enumerate(TEXTS))), *content).collect():
        assert sum(row["sizes_a"]) == len(row["tokens_a"]) and sum(row["sizes_b"]) == len(row["tokens_b"])
        a = b = 0
        for size_a, size_b in zip(row["sizes_a"], row["sizes_b"]):
            of_a, of_b = row["tokens_a"][a : a + size_a], row["tokens_b"][b : b + size_b]
            assert b"".join(sides[0].bytes[i] for i in of_a) == b"".join(sides[1].bytes[i] for i in of_b)
            a, b = a + size_a, b + size_b


def test_pieces_and_words_are_encoded_like_the_whole_text(sides):
    # Made up: white space of several kinds around words.
    text = "Ab c, don't\n d  e_ f 12 g \t h\n \ti \u00a0 j ! k" * 40 + sentence(3, 50)
    words = alignment.Words(*sides)
    for n, side in enumerate(sides):
        cut = [i for piece in alignment.pieces(text, 30) for i in side(piece)]
        assert cut == list(side(text)) == words.encode(text)[n].tolist()


def test_a_remembered_word_is_encoded_once_on_both_sides(sides):
    encoded = []

    class Noted:
        def __init__(self, side):
            self.side, self.bytes = side, side.bytes

        def encode(self, words):
            encoded.append(sorted(words))
            return self.side.encode(words)

    words = alignment.Words(*map(Noted, sides))
    first, again = words.encode_all(["one two one", "two  spaces"]), words.encode("one two one")
    assert encoded == [["one", "two", "two  spaces"]] * 2
    assert [x.tolist() for x in first[0]] == [x.tolist() for x in again]
