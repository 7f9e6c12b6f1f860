"""Token ids of whole texts, for byte-level BPE vocabularies stored by the ``tokenizers`` library or ``tiktoken``.

``tiktoken`` merges the same vocabulary to the same ids several times faster, so
it encodes all texts but those that hold a special token's string. Its split
pattern runs out of stack on very long white space, which is therefore cut out
and merged without it.
"""

from __future__ import annotations

import json
import re
from array import array
from base64 import b64decode
from collections.abc import Callable
from functools import cached_property

import tiktoken
from tokenizers import Tokenizer

# The published split pattern of these vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space that the split pattern would take as one piece, but for its last character before other text.
LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


def read_tokenizer(path: str) -> bytes:
    """The contents of a tokenizer's file, to be sent to the tasks."""
    with open(path, "rb") as f:
        return f.read()


class TextEncoder:
    """Encodes texts with a tokenizer given as the contents of its file, without adding special tokens.

    A file of ``tokenizers`` whose texts are not split by ``PATTERN`` or are
    changed first, as to lower case, is refused with a ``ValueError``.
    """

    def __init__(self, tokenizer: bytes):
        if tokenizer.startswith(b"{"):
            self._ranks = self._stored_whole(tokenizer)
        else:  # a token and its rank on each line, and no special tokens
            self._special = re.compile(r"(?!)")
            self._ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, tokenizer.splitlines())}
        self._encode = self._merges(PATTERN)

    def _merges(self, pattern: str) -> Callable[[str], list[int]]:
        return tiktoken.Encoding("merges", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}).encode_ordinary

    @cached_property
    def _encode_as_one(self) -> Callable[[str], list[int]]:
        return self._merges(r"(?s:.+)")

    def _stored_whole(self, tokenizer: bytes) -> dict[bytes, int]:
        _refuse_other_splits(json.loads(tokenizer))
        self._whole = Tokenizer.from_buffer(tokenizer)
        special = {t.content for t in self._whole.get_added_tokens_decoder().values()}
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        characters = _byte_characters()
        return {
            bytes(characters[c] for c in token): rank
            for token, rank in self._whole.get_vocab(with_added_tokens=False).items()
            if token not in special
        }

    def __call__(self, text: str) -> array:
        """The ids of a text as unsigned 32-bit integers."""
        if self._special.search(text):
            return array("I", self._whole.encode(text, add_special_tokens=False).ids)
        ids, at = array("I"), 0
        for blank in LONG_BLANK.finditer(text):
            # The last character before other text belongs to what follows.
            end = blank.end() - (blank.end() < len(text))
            ids.extend(self._encode(text[at : blank.start()]))
            ids.extend(self._encode_as_one(text[blank.start() : end]))
            at = end
        ids.extend(self._encode(text[at:]))
        return ids


def _refuse_other_splits(settings: dict) -> None:
    split, model = settings.get("pre_tokenizer") or {}, settings["model"]
    plain = split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True)
    changed = ("continuing_subword_prefix", "end_of_word_suffix", "dropout", "ignore_merges")
    if settings.get("normalizer") or not plain or model.get("type") != "BPE" or any(map(model.get, changed)):
        raise ValueError("the tokenizer's file does not describe a plain byte-level BPE vocabulary")


def _byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for
    themselves, the other bytes in order for the characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
