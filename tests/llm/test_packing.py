"""Token pieces against plain encoding, and laws of the packing."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from steedval.llm.packing import pack_documents, place
from steedval.llm.tokens import Vocabulary, encode

WORDS = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), exact_text=False)
BYTES = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), exact_text=True)
ODD = [None, "", "a\x01b c", " ", "a  b", "a   b ", " x\n  y", "tab\t b\x0b c", "don't 'S", "a<|endoftext|> b", "A<|EndOfText|>B\nC", "<|endoftext|><|ENDOFTEXT|>", "<|STARTOFTEXT|>X <|startoftext|>", "é é x́", "\U0001f600\U0001f600 a", "ΑΣ Σ", "a  b", "a　 b  "]


@pytest.mark.parametrize("vocabulary", [WORDS, BYTES])
def test_ids_equal_those_of_whole_texts(vocabulary):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice(["a", "Ab", " ", "  ", "\n", ".", "ß", "12", "\t", " ", "'s"]) for _ in range(40)) for _ in range(300)]
    tokenizer = Tokenizer.from_file(vocabulary.path)
    plain = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert encode(pa.array(texts, pa.string()), vocabulary).to_pylist() == plain


def test_pieces_fill_sequences_without_gaps(spark):
    rng = random.Random(2)
    texts = ODD + [" ".join(rng.choice("lorem ipsum dolor sit amet".split()) for _ in range(rng.choice([3, 20, 60, 200]))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    rows = pack_documents(docs, WORDS, length=64).toPandas().sort_values(["doc_id", "piece"])
    tokenizer = Tokenizer.from_file(WORDS.path)
    for doc, own in rows.groupby("doc_id"):
        ids = tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [0]
        cut = [ids[i : i + 64] for i in range(0, len(ids), 64)]
        crcs = [zlib.crc32(np.array(c, "<u4").tobytes()) for c in cut]
        assert own[["piece", "start", "length", "ids_crc32"]].values.tolist() == [[i, 64 * i, len(c), z] for i, (c, z) in enumerate(zip(cut, crcs))]
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *np.cumsum(own["length"])[:-1]]
        assert own["length"].sum() <= 64
    first_fit: list[int] = []
    for size in sorted(rows["length"], reverse=True):
        at = next((i for i, used in enumerate(first_fit) if used + size <= 64), None)
        if at is None:
            first_fit.append(size)
        else:
            first_fit[at] += size
    assert rows["sequence_id"].nunique() <= 1.05 * len(first_fit)


def test_each_piece_goes_where_the_squares_grow_least():
    rng = random.Random(4)
    lengths, capacity = [rng.randint(1, 20) for _ in range(400)], 20
    sequence, offset = place(np.array(lengths), capacity)
    used: dict[int, int] = {}
    squares = lambda state: sum(v * v for v in np.bincount([capacity - u for u in state.values() if u < capacity], minlength=1).tolist())
    for size, seq, at in zip(lengths, sequence.tolist(), offset.tolist()):
        best = min(squares(used | {s: used.get(s, 0) + size}) for s in [*used, -1] if used.get(s, 0) + size <= capacity)
        assert at == used.get(seq, 0)
        used[seq] = at + size
        assert squares(used) == best


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), WORDS).count() == 0
