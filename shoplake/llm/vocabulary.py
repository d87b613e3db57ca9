"""Byte-level BPE vocabularies read from the files of public tokenizers."""

from __future__ import annotations

import base64
import json
from dataclasses import dataclass, field

import regex
import tiktoken

# The split pattern that belongs to the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass
class Vocabulary:
    """Token bytes to ids, the merges in order, and special strings to ids."""

    ranks: dict[bytes, int]
    merges: list[tuple[int, int]] = field(default_factory=list)
    special: dict[str, int] = field(default_factory=dict)


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in JSON vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the characters
    from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_vocabulary(path: str) -> Vocabulary:
    """Read a ``.tiktoken`` rank file or a ``.json`` byte-level BPE tokenizer.

    A JSON tokenizer that does more than byte-level BPE (a normaliser, a prefix
    space, other model options) raises ValueError, as its ids would differ.
    """
    if not path.endswith(".json"):
        with open(path, "rb") as lines:
            return Vocabulary({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)})
    with open(path, encoding="utf-8") as file:
        told = json.load(file)
    model, before = told["model"], told["pre_tokenizer"] or {}
    if told["normalizer"] or before.get("type") != "ByteLevel" or before.get("add_prefix_space") \
            or model["type"] != "BPE" or model.get("ignore_merges"):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    letters, vocab = byte_letters(), model["vocab"]
    pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    special = {t["content"]: t["id"] for t in told["added_tokens"]}
    return Vocabulary({bytes(map(letters.__getitem__, word)): i for word, i in vocab.items() if word not in special},
                      [(vocab[a], vocab[b]) for a, b in pairs], special)


def encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    """The vocabulary as a tiktoken encoding, for merges ordered like their ids."""
    made = [i for i in sorted(vocabulary.ranks.values()) if i >= len(vocabulary.ranks) - len(vocabulary.merges)]
    names = {i: b for b, i in vocabulary.ranks.items()}
    if vocabulary.merges and [names[a] + names[b] for a, b in vocabulary.merges] != [names[i] for i in made]:
        raise ValueError("ids do not follow the order of the merges")
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks,
                             special_tokens=vocabulary.special)


def splitter(vocabulary: Vocabulary):
    """Function from a text to (pieces between special strings, number of special strings)."""
    find = regex.compile(PATTERN).findall
    if not vocabulary.special:
        return lambda text: (find(text), 0)
    marks = regex.compile("|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True))))

    def split(text: str) -> tuple[list[str], int]:
        parts = marks.split(text)
        return (find(text) if len(parts) == 1 else [piece for part in parts for piece in find(part)]), len(parts) - 1

    return split
