"""Token ids of whole texts, word by word.

The tokenizers library encodes a few megabytes a second. Words repeat, so each
worker remembers the ids of the words it has met and asks the library for new
ones only. Texts are cut into the words that the tokenizer itself would cut
them into. That rule is stated here for common characters; a text with any
other goes to the library whole, so the ids are always those of the library.

Preparing and cutting a text takes the library longer than finding the ids. New
words therefore reach it ready: lower-cased where the tokenizer does that, and
spelt in the characters that stand for bytes in its vocabulary.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from hashlib import sha1

import numpy as np
from tokenizers import Tokenizer

from cadence.llm.common import worker_store

REMEMBERED = 500_000  # words; then a worker starts anew, so its memory stays bounded
GROUP = 200  # texts looked up at once

# Letters, and punctuation other than the apostrophe, that every Unicode version puts in the same class.
_LETTERS, _MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", r"!-&(-/:-@\[-`{-~"
# Words take the space before them along.
_SPACED = re.compile(rf" ?[{_LETTERS}]++|'(?:[stmd]|re|ve|ll)| ?[0-9]++| ?[{_MARKS}']++|\n(?=\S|\Z)")
# White space is dropped, case is ignored, and digits stand alone.
_FOLDED = re.compile(rf" ?[{_LETTERS}]++| ?'(?:[sStTmMdD]|[rR][eE]|[vV][eE]|[lL][lL])| ?[0-9]| ?[{_MARKS}']++|[ \n]++")
_END = "\x00"  # closes a word; no word has it
_BYTES = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
# How a tokenizer prepares and cuts texts, for each rule. Texts for any other tokenizer go to the library whole.
_RULES = (
    (_SPACED, None, _BYTES | {"use_regex": True}),
    (_FOLDED, {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
     {"type": "Sequence", "pretokenizers": [
         {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
         _BYTES | {"use_regex": False}]}),
)
# The character that stands for each byte in byte-level vocabularies.
_UNSEEN = np.r_[0:33, 127:161, 173]
_SIGNS = np.arange(256, dtype="<u2")
_SIGNS[_UNSEEN] = 256 + np.arange(len(_UNSEEN))


class Encoder:
    """Encodes texts to token ids, given as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        parts = json.loads(definition)
        self.rule = next((rule for rule, *made in _RULES if made == [parts["normalizer"], parts["pre_tokenizer"]]), None)
        # The same vocabulary for words that are ready. One text holds many of them, with spaces between.
        self.cut = Tokenizer.from_str(json.dumps(parts | {
            "added_tokens": [], "normalizer": None, "post_processor": None, "pre_tokenizer": {"type": "CharDelimiterSplit", "delimiter": " "}}))
        self.signs = _SIGNS.copy()
        self.signs[[ord(c) for c in (_END if self.rule is _SPACED else _END + " \n")]] = ord(" ")
        # How many bytes each token stands for tells which tokens make up a word.
        model, vocabulary = parts["model"], self.cut.get_vocab()
        suffix = model.get("end_of_word_suffix") or ""
        self.sizes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        for token, i in vocabulary.items():
            self.sizes[i] = len(token.removesuffix(suffix))
        complete = all(chr(sign) + end in vocabulary for sign in _SIGNS for end in ("", suffix))
        if model.get("type") != "BPE" or model.get("continuing_subword_prefix") or not complete:
            self.rule = None
        self.known: dict[str, bytes] = {}

    def _library(self, texts: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, words: list[str]) -> list[bytes]:
        line = "".join([word + _END for word in words])
        given = np.frombuffer((line if self.rule is _SPACED else line.lower()).encode(), np.uint8)
        signs = self.signs[given]
        text = signs.tobytes().decode("utf-16-le")
        ids = np.array(self.cut.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        ends = np.cumsum(signs != ord(" "))[given == ord(_END)]
        ends = (4 * np.searchsorted(np.cumsum(self.sizes[ids]), ends, side="right")).tolist()
        held = ids.tobytes()
        return [held[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.rule is None:
            return self._library(texts)
        found = []
        for at in range(0, len(texts), GROUP):
            if len(self.known) > REMEMBERED:
                self.known = {}
            group = texts[at:at + GROUP]
            words = [self.rule.findall(text) for text in group]
            # A text is whole again unless it has characters or runs of white space that the rule leaves out.
            ruled = ["".join(cut) == text and not any(s in text for s in self.special) for text, cut in zip(group, words)]
            new = list(set().union(*(cut for cut, fits in zip(words, ruled) if fits)).difference(self.known))
            self.known.update(zip(new, self._words(new)))
            found += [b"".join(map(self.known.__getitem__, cut)) if fits else self._library([text])[0]
                      for text, cut, fits in zip(group, words, ruled)]
        return found


def encoder(definition: str) -> Encoder:
    """This worker's encoder for a tokenizer definition."""
    encoders = worker_store().setdefault("encoders", {})
    key = sha1(definition.encode()).digest()
    if key not in encoders:
        encoders[key] = Encoder(definition)
    return encoders[key]


def definition(path: str | None = None, name: str = "") -> str:
    """The text of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name) if path is None else path, encoding="utf-8") as file:
        return file.read()
