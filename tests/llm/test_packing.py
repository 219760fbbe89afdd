import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from skein.llm import packing


def test_every_id_lies_in_one_piece_and_sequences_have_no_gaps(documents):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    packed = packing.pack_documents(documents, capacity=256, with_ids=True)
    rows = packed.collect()
    expected = sorted([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1] for r in documents.collect())
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        assert row.length == len(row.ids) <= 256
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        by_document[row.doc_id].append(row)
        by_sequence[row.sequence_id].append((row.offset, row.length, row.ids))
    flat = []
    for pieces in by_document.values():
        copies = sum(p.start == 0 for p in pieces)
        pieces.sort(key=lambda p: p.start)
        assert sum(p.length for p in pieces) == sum(p.doc_tokens for p in pieces if p.start == 0)
        if copies == 1:
            flat.append([i for p in pieces for i in p.ids])
    assert all(ids in expected for ids in flat)
    for parts in by_sequence.values():
        at = 0
        for offset, length, _ in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    joined = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    assert joined == {k: [i for _, _, ids in sorted(v) for i in ids] for k, v in by_sequence.items()}


@pytest.mark.parametrize("text", ["Straße ÀÉÎ µm ª º", "<|endoftext|> <|ENDOFTEXT|> x.", "don't 'S it's., a.. b.,", "q　y \x85z", "日本. 12345 1.5,", "ſt ŉ é. İ", ""])
def test_word_ids_equal_those_of_the_whole_text(text):
    ids = Tokenizer.from_file(packing.default_tokenizer()).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packing._word_ids(packing.default_tokenizer()).of(text.encode()), "<u4").tolist() == ids


def test_first_fit_decreasing_matches_the_plain_search():
    lengths = np.random.default_rng(1).integers(1, 101, 300)
    bins, _ = packing.first_fit_decreasing(lengths, 100)
    room, expected = [], {}
    for item in sorted(range(300), key=lambda i: -lengths[i]):
        place = next((b for b, free in enumerate(room) if free >= lengths[item]), len(room))
        room += [100] * (place == len(room))
        room[place] -= lengths[item]
        expected[item] = place
    assert bins.tolist() == [expected[i] for i in range(300)]


def test_empty_table(documents):
    assert packing.pack_documents(documents.limit(0)).count() == 0
