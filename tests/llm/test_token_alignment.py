"""Aligned tokens against a plain reading of the rule, text by text."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from cartlake.llm import token_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

# Made up for the test: other scripts, special tokens as text, the mark that stands for a space, long runs.
TEXTS = [
    "The cat sat.", "The cat sat.", "", None, " ", "  two  spaces ", "line\nbreak\ttab", "naïve café – déjà vu",
    "漢字かな交じり文 🙂🙂", "<|endoftext|> <s> </s>", "holds ▁ the mark", "a" * 5000, " " * 3001, "\x00 zero",
    "don't we'll", "Ελληνικά и русский", "x" * 7 + "\r\n",
]


def plain_groups(text):
    """Groups of one text, cut where tokens of both sides end; none if a side does not keep the text."""
    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    if not text:
        return []
    letters = token_alignment._byte_letters()
    a_tokens = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    b_tokens = [
        (i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
        for i in b.encode(text)
    ]
    whole = (" " + text).encode()
    if any(b"".join(t for _, t in side) != whole for side in (a_tokens, b_tokens)):
        return []
    ends = []
    for side in (a_tokens, b_tokens):
        at, places = 0, []
        for i, token in side:
            at += len(token)
            places.append((at, i))
        ends.append(places)
    cuts = sorted({e for e, _ in ends[0]} & {e for e, _ in ends[1]})
    return [tuple([i for e, i in side if low < e <= high] for side in ends) for low, high in zip([0, *cuts], cuts)]


@pytest.fixture(scope="module")
def plain():
    groups = [plain_groups(t) for t in TEXTS]
    counts = Counter(pair for g in groups for pair in {(a, b) for x, y in g for a in x for b in y})
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    rows = []
    for k, g in enumerate(groups):
        links = [(a, b) for x, y in g for a in x for b in y]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        rows.append((
            k // 2, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(links),
            sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
            hashlib.sha256(text.encode()).hexdigest() if text else "",
        ))
    return rows


@pytest.mark.parametrize("share", [token_alignment.FREQUENT_SHARE, 0.01, 2.0])
def test_alignments_match_the_rule(spark, tmp_path, monkeypatch, plain, share):
    """Ids repeat, and columns clash with the result's; links are counted by either way."""
    monkeypatch.setattr(token_alignment, "FREQUENT_SHARE", share)
    rows = [(k // 2, t, "x", 5) for k, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, links string, row int").write.parquet(f"{tmp_path}/documents.parquet")
    found = token_alignment.document_alignments(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == sorted(plain)
    assert plain[10][1] == 0 and plain[9][1] > 0


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert token_alignment.document_alignments(spark, str(tmp_path)).count() == 0
