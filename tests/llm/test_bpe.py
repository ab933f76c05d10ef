"""Token ids and decoded texts against the tokenizer itself, on made-up texts."""

import random
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from amplicore.llm import bpe

TEXTS = [None, "", " ", "  two  spaces \n\n\tand a tab ", "It's they'll WE'RE 'tis", "naïve Évreux 北京市 ١٢٣ ½ ²", "a<|endoftext|>b !!<|endoftext|> <|endoftext", "<|endoftext|>" * 3,
         "  x​ 　 y\x1c\x85z", "é 👩‍👩‍👧 \U0001F600\U0001F600", "\x00\x01�", "word " * 30000, "x" * 3000, "same text", "same text"]

DEFINITION = bpe.read_tokenizer()
OWN = Tokenizer.from_str(DEFINITION)


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("block_words", [1_000_000, 3])
def test_ids_and_texts_are_the_tokenizers_own(spark, scratch, monkeypatch, block_words):
    monkeypatch.setattr(bpe, "BLOCK_WORDS", block_words)
    rows = [(i if i != 4 else None, t, i, "own", [1]) for i, t in enumerate(TEXTS)] + [(1, "repeated id", 1, "", None)]
    spark.createDataFrame(rows, "doc_id long, text string, block long, words string, ids array<int>").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    want = []
    for doc_id, text, *_ in rows:
        ids = OWN.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id, len(ids), digest(",".join(map(str, ids))), digest(OWN.decode(ids, skip_special_tokens=False))))
    assert sorted(map(tuple, bpe.document_tokens(spark, scratch).collect()), key=str) == sorted(want, key=str)
    assert bpe.encode_texts(spark.createDataFrame([], "doc_id long, text string"), bpe.read_tokenizer()).count() == 0


@settings(max_examples=400, deadline=None)
@given(st.text(st.one_of(st.characters(codec="utf-8", exclude_categories=["Cn"]), st.sampled_from(" \n\t'sdlmrtve!<|>1aé")), max_size=40))
def test_words_are_split_like_the_tokenizer_splits(text):
    own, words = OWN, bpe.Vocabulary(DEFINITION).split(text)
    assert "".join(words) == text
    assert [i for w in words for i in own.encode(w, add_special_tokens=False).ids] == own.encode(text, add_special_tokens=False).ids


def test_cut_and_unknown_ids_decode_like_the_tokenizer(spark):
    rng = random.Random(5)
    rows = [[rng.randrange(50257) for _ in range(12)] for _ in range(60)] + [OWN.encode("北京市 😀").ids[:-1], [], [60000, 64, -1], None]
    found = bpe.decode_ids(spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "n int, ids array<int>"), DEFINITION).collect()
    assert {r.n: r.decoded for r in found} == {i: OWN.decode([t for t in r or [] if t >= 0], skip_special_tokens=False) for i, r in enumerate(rows)}
