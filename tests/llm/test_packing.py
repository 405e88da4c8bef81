import os
import zlib

import numpy as np
import pytest

from llm.packing import TokenIds, cut, pack, plan_bins
from llm.queries import added_tokens, tokenizer_ranks

TEXTS = ["", " ", "a  b", "x\n y", "x\n \ny", "tail  ", "It's <|endoftext|> 12 345!!", "a  <|endoftext|><|endoftext|>\n\n b", "ñandú  über\r\n\tz", "the of and " * 900]


@pytest.fixture(scope="module")
def reference():
    from tokenizers import Tokenizer
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: t.encode(text, add_special_tokens=False).ids


def test_ids_equal_the_tokenizer_file(reference):
    encoder = TokenIds(tokenizer_ranks(), added_tokens())
    for text in TEXTS:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == reference(text)


def test_very_long_runs_of_blanks(reference):
    encoder = TokenIds(tokenizer_ranks(), added_tokens())
    for text in (" " * 1_000_000, "a" + "\n" * 60_000 + " b  c", "x" + " " * 70_000 + "<|endoftext|>", "\t " * 60_000 + "\n", " " * 50_000 + "y", " " * 50_001 + "y"):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == reference(text)


def test_cut_leaves_only_the_first_piece_short():
    assert cut(5, 10) == [(0, 5)] and cut(20, 10) == [(0, 10), (10, 10)] and cut(23, 10) == [(0, 3), (3, 10), (13, 10)]


def test_plan_fills_bins_and_uses_every_piece():
    counts = {7: 3, 6: 1, 4: 5, 3: 9, 1: 2}
    plan = plan_bins(counts, 10)
    used = {}
    for p in plan:
        assert sum(x * n for x, n in p.content) <= 10
        for x, n in p.content:
            used[x] = used.get(x, 0) + n * p.bins
    assert used == counts
    assert sum(p.bins for p in plan) == -(-sum(x * n for x, n in counts.items()) // 10)


def test_pack_covers_every_token_without_gaps(spark, reference):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, None, "x"), (None, "no id", "x"), (2, TEXTS[2], "x")]
    got = pack(spark.createDataFrame(rows, "doc_id long, text string, length string"), tokenizer_ranks(), 16, added=added_tokens()).collect()
    want = []
    for doc, text, _ in rows:
        ids = [*reference(text or ""), 2]
        want += [(doc, i, s, n, zlib.crc32(np.array(ids[s:s + n], "<u4").tobytes())) for i, (s, n) in enumerate(cut(len(ids), 16))]
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted((tuple(r[:5]) for r in got), key=key) == sorted(want, key=key)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 16
    assert len(sequences) <= -(-sum(r.length for r in got) // 16) + 1


def test_pack_of_no_documents_is_empty(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), tokenizer_ranks()).count() == 0
