"""Encode texts with a tokenizer file, byte-level BPE ones several times faster than by the file's own library."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cache

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer

#: How byte-level BPE splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a long text that are encoded at once, about.
PART_CHARS = 1_000_000


def _byte_letters() -> dict[str, int]:
    """The letter by which such a vocabulary writes each byte: printable Latin-1 as itself, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _ranked(tokenizer: str) -> Encoding | None:
    """The same vocabulary as ranks, if the file describes plain byte-level BPE whose ids follow the order of merges."""
    config = json.loads(tokenizer)
    model, split = config["model"], config["pre_tokenizer"] or {}
    plain = model["type"] == "BPE" and not (config["normalizer"] or model.get("unk_token") or model.get("end_of_word_suffix") or model.get("continuing_subword_prefix") or model.get("dropout"))
    if not plain or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
        return None
    added, letters = {t["content"]: t["id"] for t in config["added_tokens"]}, _byte_letters()
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    ranks = {bytes(letters[c] for c in word): i for word, i in model["vocab"].items() if word not in added}
    return Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)


def _parts(text: str) -> list[str]:
    """The text, cut where byte-level BPE always starts a new word: before a single space between two ASCII letters."""
    out, begin = [], 0
    while len(text) - begin > PART_CHARS:
        at = text.find(" ", begin + PART_CHARS)
        while at >= 0 and not (text[at - 1 : at + 2 : 2].isascii() and text[at - 1 : at + 2 : 2].isalpha() and at + 1 < len(text)):
            at = text.find(" ", at + 1)
        if at < 0:
            break
        out.append(text[begin:at])
        begin = at
    return [*out, text[begin:]]


@cache
def encoder(tokenizer: str) -> Callable[[str], np.ndarray]:
    """A function that gives the ids of a text, the same as the tokenizer's own without its start and end marks.

    ``tokenizer`` is the JSON of a tokenizers file.
    """
    ranked = _ranked(tokenizer)
    if ranked is None:
        own = Tokenizer.from_str(tokenizer)
        return lambda text: np.array(own.encode(text, add_special_tokens=False).ids, np.uint32)
    marks = ranked.special_tokens_set

    def encode(text: str) -> np.ndarray:
        if any(mark in text for mark in marks):
            return np.array(ranked.encode(text, allowed_special="all"), np.uint32)
        return np.concatenate([np.array(ranked.encode_ordinary(part), np.uint32) for part in _parts(text)])

    return encode
