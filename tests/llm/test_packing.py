"""Packing: a tight, gapless layout whose token ids equal those of whole texts."""

import os
import random
import zlib

import numpy as np
import pytest

from txlens.llm.packing import WordTokenizer, best_fit, pack_documents

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no vocabulary file")


def brute_best_fit(lengths, capacity):
    rooms = []
    for n in lengths:
        fits = [i for i, room in enumerate(rooms) if room >= n]
        if fits:
            rooms[min(fits, key=lambda i: rooms[i])] -= n
        else:
            rooms.append(capacity - n)
    return sorted(rooms)


def test_best_fit_equals_a_scan_of_all_open_sequences():
    draw = random.Random(5)
    for capacity in (1, 7, 64, 100):
        lengths = sorted((draw.randint(1, capacity) for _ in range(300)), reverse=True)
        sequences, offsets = best_fit(lengths, capacity)
        used = {}
        for n, s, at in zip(lengths, sequences, offsets):
            assert used.get(s, 0) == at
            used[s] = at + n
        assert sorted(capacity - u for u in used.values()) == brute_best_fit(lengths, capacity)


@needs_vocabulary
def test_ids_by_word_equal_ids_of_the_whole_text():
    from tokenizers import Tokenizer
    whole, words = Tokenizer.from_file(TOKENIZER), WordTokenizer(TOKENIZER)
    # made-up texts with marks, special tokens and unusual white space
    for text in ("", " ", "It's  DON'T\n\nstop", "naïve café ́x", "a<|endoftext|>b <|x",
                 "tab\there\x1cand\x85there now", "日本語 mixed 123.45!?", "ﬁ İstanbul ß"):
        ids = np.frombuffer(words.encode(text), "<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids, repr(text)


@needs_vocabulary
def test_packed_documents_round_trip(spark):
    from tokenizers import Tokenizer
    rows = [(1, None), (2, ""), (3, "word " * 150), (4, "two words"), (4, "two words"), (5, "a b c")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, length int")
    out = pack_documents(docs, TOKENIZER, capacity=64).orderBy("sequence_id", "offset").collect()
    used = {}
    for r in out:
        assert used.get(r.sequence_id, 0) == r.offset
        used[r.sequence_id] = r.offset + r.length
        assert r.length <= 64
    whole = Tokenizer.from_file(TOKENIZER)
    for doc, text in set(rows):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        for r in (r for r in out if r.doc_id == doc):
            part = np.array(ids[r.start:r.start + r.length], "<u4")
            assert len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32
        assert sum(r.length for r in out if r.doc_id == doc) == len(ids) * rows.count((doc, text))
    assert pack_documents(docs.limit(0), TOKENIZER).collect() == []
