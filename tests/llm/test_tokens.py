"""Token ids against the library's own, for texts made of unusual pieces."""

from __future__ import annotations

import json
import random
from array import array

import pytest
from tokenizers import Tokenizer

from cadence.llm import tokens

PIECES = ["'", "s", "S", "ſ", "t", "re", "RE", "ve", "ll", "LL", "d", "m", " ", " ", "\n", "\t", "\r\n", " ", " ", "a", "Wort", "é", "é", "ß", "İ", "Σ", "ς",
          "K", "1", "23", "²", "½", "٣", "日本", "\U0001f600", "‍", ".", ",", "--", "<|endoftext|>", "<|", "\x00", "\x1c", "\x7f", "\x85", "ª", "µ", "×", "ÿ", "Ā"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_of_unusual_texts(name):
    definition = tokens.definition(name=name)
    library, own = Tokenizer.from_str(definition), tokens.Encoder(definition)
    assert own.rule is not None
    draw = random.Random(name)
    texts = ["it'ſ", "it'S", *("".join(draw.choices(PIECES, k=draw.randrange(12))) for _ in range(100_000))]
    want = [array("I", x.ids).tobytes() for x in library.encode_batch_fast(texts, add_special_tokens=False)]
    assert [t for t, a, b in zip(texts, own.encode(texts), want) if a != b] == []


def test_other_tokenizers_use_the_library():
    parts = json.loads(tokens.definition(name="byte_bpe_50k.json"))
    parts["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": [{"type": "Digits", "individual_digits": True}, parts["pre_tokenizer"]]}
    own = tokens.Encoder(json.dumps(parts))
    assert own.rule is None
    assert own.encode(["1234 a"])[0] == array("I", Tokenizer.from_str(json.dumps(parts)).encode("1234 a").ids).tobytes()


def test_new_words_go_to_the_library_in_one_text():
    own, given = tokens.Encoder(tokens.definition(name="word_bpe_49k.json")), []

    class Watched:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def encode_batch_fast(self, texts, **options):
            given.append(len(texts))
            return self.tokenizer.encode_batch_fast(texts, **options)

    own.cut = Watched(own.cut)
    own.encode(["one two three", "two four", ""])
    assert given == [1]


@pytest.mark.parametrize(("name", "ready"), [
    ("word_bpe_49k.json", ["four", "one", "three", "two"]),
    ("byte_bpe_50k.json", ["One", "two", "Ġfour", "Ġthree", "Ġtwo"]),
])
def test_new_words_are_ready_for_the_vocabulary(name, ready):
    own, given = tokens.Encoder(tokens.definition(name=name)), []

    class Watched:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    own.cut = Watched(own.cut)
    own.encode(["One two three", "two four"])
    assert sorted(set(" ".join(given).split())) == ready
