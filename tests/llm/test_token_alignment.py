"""Token alignment against a plain walk over both tokenizers' output; all texts are made up for the tests."""

import os
from collections import Counter
from hashlib import sha256

import pytest

from tenantflow.llm import token_alignment
from tenantflow.llm.storage import stored

TEXTS = [(1, "The aligned words, aligned again: naïve café 12345!"), (2, None), (3, ""), (4, "<s> <|endoftext|> <unk> </s> <0x41>"),
         (5, "日本語 🙂🙂 \x00\t x\n\n  y"), (5, "The aligned words"), (5, "The aligned words"), (6, "a ▁ mark the model reads as a space"),
         (None, "ACGT" * 3000), (7, " "), (8, "ΣΑΣ ́ ½ ①")]


def spelled(ids, pieces):
    ends, at = [], 0
    for i in ids:
        at += len(pieces[i])
        ends.append(at)
    return ends


def walk(text, files):
    """The groups of a text: lists of ids of both sides, cut where tokens of both end."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    pieces = [token_alignment.vocabulary(file).pieces for file in files]
    ids = [a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")]
    if not text or any(b"".join(p[i] for i in side) != (" " + text).encode() for side, p in zip(ids, pieces, strict=True)):
        return []
    ends = [spelled(side, p) for side, p in zip(ids, pieces, strict=True)]
    groups, done = [], [0, 0]
    for cut in sorted(set(ends[0]) & set(ends[1])):
        upto = [side.index(cut) + 1 for side in ends]
        groups.append([ids[n][done[n] : upto[n]] for n in (0, 1)])
        done = upto
    return groups


@pytest.mark.parametrize("frequent", [1 << 18, 3])
def test_links_equal_a_plain_walk(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([(i, text, "x", "y") for i, text in TEXTS], "doc_id long, text string, row string, a_ids string")
    aligned = stored(token_alignment.align(docs, *files), "aligned")
    found = token_alignment.summarise(aligned, token_alignment.link_counts(aligned, *files), *files).collect()

    walked = [(i, walk(text, files)) for i, text in TEXTS]
    links = Counter((a[-1], b[-1]) for _, groups in walked for a, b in groups)
    most = Counter()
    for (_, b), count in links.items():
        most[b] = max(most[b], count)
    listed = lambda ids: ",".join(map(str, ids))
    wanted = Counter()
    for i, groups in walked:
        counts = [(links[a[-1], b[-1]], most[b[-1]]) for a, b in groups]
        digest = sha256(";".join(f"{listed(a)}|{listed(b)}" for a, b in groups).encode()).hexdigest() if groups else ""
        wanted[(i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(groups),
                sum(x == y for x, y in counts), sum(x for x, _ in counts), digest)] += 1
    assert Counter(map(tuple, found)) == wanted
    assert sum(bool(groups) for _, groups in walked) >= 7


def test_no_documents_have_no_links(spark):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = token_alignment.align(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert token_alignment.summarise(aligned, token_alignment.link_counts(aligned, *files), *files).collect() == []
