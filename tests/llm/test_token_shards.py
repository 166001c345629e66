import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from cityflow.llm.token_shards import compress_ids, expand_ids, read_token_shards, write_token_shards


def test_compressed_ids_expand_in_full_and_in_part():
    rnd = np.random.default_rng(1)
    phrases = [rnd.integers(0, 500, n) for n in (2, 3, 5, 9, 40)]
    for n in (0, 1, 5, 3000):
        ids = np.concatenate([np.zeros(0, int), *(phrases[rnd.integers(5)] if rnd.random() < .8 else rnd.integers(0, 500, 3) for _ in range(n))])
        ids = np.concatenate([ids, np.full(n, 7)]).astype(np.uint32)
        symbols, pairs, lengths = compress_ids(ids, 500)
        assert (expand_ids(symbols, pairs, lengths, 500) == ids).all()
        assert n < 3000 or len(symbols) + 2 * len(pairs) < len(ids) / 3
        for _ in range(50 if n else 0):
            a, b = sorted(rnd.integers(0, len(ids) + 1, 2).tolist())
            if b > a:
                assert (expand_ids(symbols, pairs, lengths, 500, a, b) == ids[a:b]).all()


def test_shards_hold_what_the_tokenizer_gives(spark, scratch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    rnd = random.Random(6)
    bits = ["word", " ", "  ", "\n", "\t", "été", " ", " ", "　", "\u0085", " ", "'s", "'ll", "12", "...", "日本", "😀", "A", " the", " of",
            "à", "<|endoftext|>", "​", "\r\n"]
    texts = ["".join(rnd.choice(bits) for _ in range(rnd.randrange(60))) for _ in range(400)]
    texts += ["", None, " ", " a", "a ", "the same " * 3000]
    rows = [(i * 3 - 50, t) for i, t in enumerate(texts)] + [(1, "twice"), (1, "twice"), (None, "no id")]
    rnd.shuffle(rows)
    path = os.path.join(scratch, "shards")
    write_token_shards(spark.createDataFrame(rows, "doc_id long, text string"), path, file, end_id=2)
    got = sorted(read_token_shards(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc for r in got] == sorted((r[0] for r in rows), key=lambda d: (d is not None, d))
    start = 0
    want = sorted((d is not None, d or 0, np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes()) for d, t in rows)
    assert sorted((r.doc is not None, r.doc or 0, bytes(r.ids)) for r in got) == want
    for r in got:
        assert (r.start, r.n_tokens, r.crc32) == (start, len(r.ids) // 4, zlib.crc32(r.ids))
        start += r.n_tokens


def test_empty_table(spark, scratch):
    path = os.path.join(scratch, "none")
    write_token_shards(spark.createDataFrame([], "doc_id long, text string"), path,
                       os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    assert read_token_shards(spark, path).count() == 0


def test_large_vocabularies_are_compressed_too():
    rnd = np.random.default_rng(2)
    ids = np.tile(rnd.integers(60_000, 250_000, 40), 300).astype(np.uint32)
    symbols, pairs, lengths = compress_ids(ids, 250_000)
    assert len(symbols) + 2 * len(pairs) < len(ids) / 20
    assert (expand_ids(symbols, pairs, lengths, 250_000) == ids).all()
