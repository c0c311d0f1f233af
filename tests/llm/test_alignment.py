"""Aligning the tokens of two vocabularies, against a plain reading of the definition."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from functools import reduce
from itertools import accumulate, pairwise

import sentencepiece
from tokenizers import Tokenizer

from roadtier.llm import alignment, bpe

DOCS = "doc_id long, text string"


def _texts():
    """Made-up texts with gaps, several scripts, control strings and text that cannot be aligned."""
    rng = random.Random(5)
    parts = ["a", "word", " ", " ", "  ", "\n", "\t", " ", "'s", "Haus", "12", "...", "你好", "。", "🎉", "</s>", "<|endoftext|>"]
    made = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(150)]
    return [None, "", " ", "\n", " lead", "trail ", "a▁b c", "x" * 700, *made, made[0], " ".join(made)]


def _spans(ids, tokens):
    ends = [0, *accumulate(map(len, tokens))]
    return [(i, start, end) for i, (start, end) in zip(ids, pairwise(ends), strict=True)]


def expected(texts):
    first = Tokenizer.from_file(bpe.vocabulary_path())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=bpe.vocabulary_path("piece_bpe_32k.model"))
    byte_of = {c: b for b, c in enumerate(bpe.byte_symbols())}
    rows, documents = [], Counter()
    for text in texts:
        a = b = links = []
        groups = []
        if text:
            found = first.encode(" " + text, add_special_tokens=False)
            ids = second.encode(text)
            spelled_a = [bytes(byte_of[c] for c in token) for token in found.tokens]
            spelled_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in ids]
            if b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode():
                a, b = _spans(found.ids, spelled_a), _spans(ids, spelled_b)
                links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
                for low, high in pairwise([0, *sorted({x[2] for x in a} & {y[2] for y in b})]):
                    groups.append("|".join(",".join(str(i) for i, start, end in side if low <= start and end <= high) for side in (a, b)))
        documents.update(set(links))
        rows.append((len(a), len(b), len(groups), links, ";".join(groups)))
    most = defaultdict(int)
    for (i, _), n in documents.items():
        most[i] = max(most[i], n)
    return [
        (n_a, n_b, n_groups, len(links), sum(documents[p] == most[p[0]] for p in links), sum(documents[p] for p in links), hashlib.sha256(text.encode()).hexdigest() if text else "")
        for n_a, n_b, n_groups, links, text in rows
    ]


def test_alignment_equals_its_definition_whole_and_in_chunks(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "kept out") for i, t in enumerate(texts)], DOCS + ", pairs string").repartition(3)
    want = expected(texts)
    for chunk in (1 << 20, 90):
        got = {r[0]: tuple(r)[1:] for r in alignment.align(docs, chunk=chunk).collect()}
        assert [got[i] for i in range(len(texts))] == want


def test_joining_fragments_is_associative():
    """However a text is cut and its fragments are joined, the closed texts add up to it."""
    rng = random.Random(6)
    for text in filter(None, _texts()):
        cuts = sorted(rng.choices(range(len(text) + 1), k=6))
        chunks = [(alignment.Fragment(False, "", text[i:j]), []) for i, j in pairwise([0, *cuts, len(text)])]

        def joined(left, right):
            whole, closed = alignment.join(left[0], right[0])
            return whole, [*left[1], closed, *right[1]]

        from_left = reduce(joined, chunks)
        while len(chunks) > 1:
            i = rng.randrange(len(chunks) - 1)
            chunks[i : i + 2] = [joined(*chunks[i : i + 2])]
        assert chunks[0][0] == from_left[0] == alignment.fragment(text)[0]
        ends, closed = chunks[0]
        assert ends.head + "".join(closed) + ends.tail == text
        assert "".join(closed) == "".join(from_left[1])


def test_no_documents(spark):
    assert alignment.align(spark.createDataFrame([], DOCS)).collect() == []
