"""Encoding texts piece by piece with a cache.

Natural text repeats its words, and a tokenizer works on one pre-token at a time, so most of its
work can be looked up. A piece here is a run of white space with the run of other characters
after it; where that run starts with a plain word, such as ``word,``, what follows the word is a piece
of its own. Tokens of byte-level BPE never span the start of white space or the end of a run of
letters, so the ids of a text are the ids of its pieces in a row. Control characters 0x1C to 0x1F
count as ordinary characters, as in the tokenizer's own rules.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from itertools import islice

import numpy as np
from tokenizers import Tokenizer

LETTERS = "A-Za-zÀ-ÖØ-öø-ʯЀ-ҁ"
SPACED = r"[^\S\x1c-\x1f]*(?:\S|[\x1c-\x1f])+|[^\S\x1c-\x1f]+"
PIECE = re.compile(rf"[^\S\x1c-\x1f]*+[{LETTERS}]++(?![^\x00-\x7f])|{SPACED}")
#: For tokenizers with added tokens that start with a letter or look at their neighbours.
SPACED_PIECE = re.compile(SPACED)
PLAIN_WORD = re.compile(f" ?[{LETTERS}]+")
WORD_START = re.compile(r"(?<=[!-~])(?= [!-~])")
BLOCK_CHARS = 1 << 20
CACHE_PIECES = 300_000
KEPT_PIECES = 100_000
CACHED_CHARS = 48


def read_tokenizer(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file as text, to be sent to the tasks. ``path``: a file, or the folder that
    holds ``name``; by default the folder named by the environment variable TOKENIZER_DIR."""
    path = path or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(path, name) if os.path.isdir(path) else path, encoding="utf-8") as f:
        text = f.read()
    rule = json.loads(text).get("pre_tokenizer") or {}
    if rule.get("type") != "ByteLevel" or rule.get("add_prefix_space") or not rule.get("use_regex", True):
        raise ValueError("the tokenizer must be byte-level BPE without a prefix space")
    return text


def text_blocks(text: str, size: int = BLOCK_CHARS) -> Iterator[str]:
    """Cut a long text before single spaces between printable ASCII characters."""
    start = 0
    while len(text) - start > size:
        cut = WORD_START.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def byte_characters() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte: itself if printable."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {**{b: chr(b) for b in printable}, **{b: chr(256 + n) for n, b in enumerate(others)}}


class PieceEncoder:
    """Looks pieces up in ``frequent``, then among those met before, then asks the tokenizer.

    With ``counts`` it gives numbers of ids, otherwise the ids as little-endian 32-bit integers.
    When the cache of met pieces is full, only those met first stay, as most frequent words are among
    them. It leaves out very long ones, so memory is bounded and results do not depend on it.
    """

    def __init__(self, tokenizer_json: str, counts: bool, frequent: dict | None = None):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        added = {n: len(t.content.encode()) for n, t in self.tokenizer.get_added_tokens_decoder().items()}
        #: Bytes of text that each id stands for; the vocabulary writes one character a byte.
        self.id_bytes = np.zeros(max([*vocabulary.values(), *added]) + 1, np.int64)
        self.id_bytes[list(vocabulary.values())] = [len(t) for t in vocabulary]
        self.id_bytes[list(added)] = list(added.values())
        tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.plain = self.tokenizer.normalizer is None and not any(t.single_word or t.content[:1].isalpha() for t in tokens)
        self.split = (PIECE if self.plain else SPACED_PIECE).findall
        self.model, self.characters = self.tokenizer.model, byte_characters()
        self.counts, self.combine = counts, sum if counts else b"".join
        self.frequent = frequent or {}
        self.known = dict(self.frequent)

    def _ask(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of new pieces. Plain words go straight to the tokenizer's model, as there is nothing to
        split. Others that start with white space and end without are encoded as one text, whose ids
        are dealt out by the bytes they stand for."""
        found, others, model = {}, [], self.model.tokenize
        for p in pieces:
            if self.plain and PLAIN_WORD.fullmatch(p):
                word = p.replace(" ", "Ġ") if p.isascii() else p.encode().decode("latin-1").translate(self.characters)
                found[p] = as_bytes([t.id for t in model(word)])
            else:
                others.append(p)
        apart = [p for p in others if not p[0].isspace() or p[0] in "\x1c\x1d\x1e\x1f" or p[-1].isspace()]
        found.update((p, as_bytes(self.tokenizer.encode(p, add_special_tokens=False).ids)) for p in apart)
        joined = [p for p in others if p not in found] if apart else others
        if joined:
            ids = np.asarray(self.tokenizer.encode_batch_fast(["".join(joined)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.cumsum([len(p.encode()) for p in joined])
            cuts = (np.searchsorted(np.cumsum(self.id_bytes[ids]), ends) * 4 + 4).tolist()
            data = ids.tobytes()
            found.update(zip(joined, (data[a:b] for a, b in zip([0, *cuts], cuts))))
        return found

    def encode(self, text: str):
        pieces = self.split(text)
        try:
            return self.combine(map(self.known.__getitem__, pieces))
        except KeyError:
            values = self._ask(list(set(pieces).difference(self.known)))
        if self.counts:
            values = {p: len(v) // 4 for p, v in values.items()}
        self.known.update(values)
        result = self.combine(map(self.known.__getitem__, pieces))
        if len(max(values, key=len)) > CACHED_CHARS:
            for p in values:
                if len(p) > CACHED_CHARS:
                    del self.known[p]
        if len(self.known) - len(self.frequent) > CACHE_PIECES:
            self.known = dict(islice(self.known.items(), len(self.frequent) + KEPT_PIECES))
        return result


_kept: dict[tuple, PieceEncoder] = {}


def worker_encoder(tokenizer_json: str, counts: bool, frequent: dict | None = None) -> PieceEncoder:
    """The encoder of this Python worker, which outlives a task; only the latest one is kept."""
    key = (hash(tokenizer_json), counts, hash(frozenset((frequent or {}).items())))
    if key not in _kept:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _kept.clear()
        _kept[key] = PieceEncoder(tokenizer_json, counts, frequent)
    return _kept[key]
