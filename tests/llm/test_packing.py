"""Token ids against the tokenizer library, and packings against their rules, on texts made up for the test."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from skillgrid.llm.packing import pack, plan_packing, token_encoder, training_sequences

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = ["", " ", "\n\n  a", "It's 12 o'clock,\t x  \r\n y ", "naïve façade 日本語 🙂🙂 \x00\x1f", "<|endoftext|> <|x|>", "a <|endoftext|> b",
             "a" * 5000, "   " * 700, "1234567 ٣٤ ½ ²", "don't we'll I'M", " x y\u0085z"]


def test_ids_equal_the_tokenizer_library():
    library = Tokenizer.from_file(TOKENIZER)
    for text in ODD_TEXTS:
        assert token_encoder(TOKENIZER)(text) == library.encode(text, add_special_tokens=False).ids


def test_a_special_token_in_a_text_is_one_id():
    assert len(token_encoder(TOKENIZER)("a <|endoftext|> b")) == 4


def test_plan_places_every_piece_once_and_wastes_little():
    rng = random.Random(2)
    for _ in range(30):
        counts = {rng.randint(1, 100): rng.randint(1, 300) for _ in range(rng.randint(1, 40))}
        used = {}
        for length, group in plan_packing(counts, 100).groupby("length"):
            group = group.sort_values("first_rank")
            ends = [*group["first_rank"][1:], counts[length]]
            for row, end in zip(group.itertuples(), ends):
                for rank in range(row.first_rank, end):
                    nth, place = divmod(rank - row.first_rank, row.each)
                    used.setdefault(row.first_sequence + nth, []).append((row.offset + place * length, length))
        assert sum(map(len, used.values())) == sum(counts.values())
        for parts in used.values():
            at = 0
            for offset, length in sorted(parts):
                assert offset == at
                at += length
            assert at <= 100
        whole = sum(k * n for k, n in counts.items())
        long_ones = sum(n for k, n in counts.items() if k > 50)
        assert len(used) <= 11 / 9 * max(-(-whole // 100), long_ones) + 1


def test_pack_keeps_every_token_in_place(spark):
    rng = random.Random(1)
    texts = ODD_TEXTS + [None] + [" ".join(f"w{rng.randint(0, 999)}" for _ in range(rng.randint(1, 900))) for _ in range(60)]
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[3]), (None, "no id")], "doc_id bigint, text string")
    encode = token_encoder(TOKENIZER)
    pieces = pack(docs, TOKENIZER, max_tokens=256).collect()
    by_sequence, starts = {}, {}
    for p in pieces:
        ids = [*encode((texts[p.doc_id] if p.doc_id is not None else "no id") or ""), 0]
        part = np.array(ids[p.start:p.start + p.length], "<u4")
        assert len(part) == p.length and zlib.crc32(part.tobytes()) == p.ids_crc32
        assert p.length == 256 or p.piece == 0
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
        starts.setdefault(p.doc_id, []).append((p.start, p.length, len(ids)))
    for parts in by_sequence.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 256
    for doc_id, found in starts.items():
        assert sum(n for _, n, _ in found) == found[0][2] * (2 if doc_id == 3 else 1)
    sequences = training_sequences(docs, TOKENIZER, max_tokens=256).collect()
    assert sum(len(s.ids) for s in sequences) == sum(p.length for p in pieces)
    assert all(len(s.ids) <= 256 and len(s.offsets) == len(s.doc_ids) for s in sequences)
    assert pack(docs.limit(0), TOKENIZER).count() == 0
