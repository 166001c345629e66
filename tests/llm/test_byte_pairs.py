import hashlib
import os
import random

import numpy as np
from tokenizers import Tokenizer

from cityflow.llm.byte_pairs import (Splitter, build_transducer, compile_codec, decode, encode, find_words, merge_long, merge_words,
                                     read_merges, round_trip)

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed(words):
    return np.frombuffer(b"".join(words), dtype=np.uint8), np.concatenate(([0], np.cumsum([len(w) for w in words]))).astype(int)


def test_transducer_numbers_its_words_and_shares_endings():
    words = sorted({a + b for a in (b"walk", b"talk", b"jump", b"x") for b in (b"", b"s", b"ed", b"ing", b"ings")})
    edges, targets, adds, final = build_transducer(words)
    assert len(final) < 25 < sum(map(len, words))
    codec = read_merges(open(FILE).read())._replace(edges=edges, targets=targets, adds=adds, final=final)
    assert find_words(codec, *packed(words)).tolist() == list(range(len(words)))
    assert find_words(codec, *packed([b"wal", b"walkin", b"walkingsx", b"y", b"", b"talks"])).tolist() == [-1] * 5 + [words.index(b"talks")]


def test_merging_equals_the_tokenizer_on_short_and_long_words():
    rnd = random.Random(2)
    codec, tokenizer = read_merges(open(FILE).read()), Tokenizer.from_file(FILE)
    words = ["".join(rnd.choice(letters) for _ in range(rnd.randrange(1, 90))) for letters in ("ab", "aé日", "etaoinshrdlu") for _ in range(150)]
    ids, bounds = merge_words(codec, *packed([w.encode() for w in words]))
    for word, a, b in zip(words, bounds, bounds[1:]):
        want = tokenizer.encode(word, add_special_tokens=False).ids
        assert ids[a:b].tolist() == want
        assert merge_long(codec, codec.byte_ids[np.frombuffer(word.encode(), dtype=np.uint8)]).tolist() == want


def test_every_character_splits_as_the_tokenizer_splits_it():
    splitter = Splitter(open(FILE).read())
    rnd = random.Random(4)
    for c in [*range(0x3000), *rnd.sample(range(0xE000, 0x110000), 20_000)]:
        text = f"a{chr(c)}1{chr(c)}! {chr(c)}"
        assert splitter.words(text) == [text[a:b] for _, (a, b) in splitter.cut(text)], hex(c)


def test_texts_make_a_round_trip_through_the_tokenizers_ids(spark):
    rnd = random.Random(6)
    bits = ["word", " ", "  ", "\n", "\t", "été", " ", "　", "\u0085", "'s", "'ll", "12", "...", "日本", "😀", "A", " the", " of",
            "<|endoftext|>", "​", "\r\n", "\U00016ea0"]
    rows = [(i, "".join(rnd.choice(bits) for _ in range(rnd.randrange(60))), "x") for i in range(400)]
    rows += [(1, "twice", None), (1, "twice", None), (None, "no id", "y"), (900, None, "z"), (901, "", "z"), (902, "z" * 300_000 + " the same" * 50_000, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    codec, tokenizer = compile_codec(docs, FILE, lexicon_words=20), Tokenizer.from_file(FILE)
    got = decode(encode(docs, codec, FILE), codec).collect()
    want = [(d, tokenizer.encode(t or "", add_special_tokens=False).ids, t or "") for d, t, _ in rows]
    assert sorted(map(repr, ((r.doc_id, r.ids, r.text) for r in got))) == sorted(map(repr, want))


def test_documents_table(spark, data_root):
    tokenizer = Tokenizer.from_file(FILE)
    for folder in ("sf0.001", "odd"):
        docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
        want = []
        for doc_id, text in docs:
            ids = tokenizer.encode(text or "", add_special_tokens=False).ids
            want.append((doc_id, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                         hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()))
        assert sorted(map(repr, map(tuple, round_trip(spark, f"{data_root}/{folder}").collect()))) == sorted(map(repr, want))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    codec = compile_codec(docs, FILE)
    assert decode(encode(docs, codec, FILE), codec).collect() == []
