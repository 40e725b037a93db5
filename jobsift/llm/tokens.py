"""Token ids of whole texts with a byte-level BPE tokenizer, many texts at a time.

Such a tokenizer never joins a word with what follows the next single space, so a text may be cut before those
spaces and every distinct piece encoded once. Corpora repeat their words, which makes this several times faster than
encoding text by text, with the same ids. A text with other white space next to a space is encoded as it is.

Where a definition allows it, pieces are encoded by tiktoken, which merges by the order of the ids and gives the same
ids as the tokenizers library in a fraction of the time.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# White space next to a single space: the tokenizer may then form pieces that cross the cut.
IRREGULAR = re.compile(r" (?:(?=\s)|(?<=\s ))")
# Pieces and their characters remembered at most between calls; beyond that, the memory starts anew.
MOST_PIECES = 600_000
MOST_CHARACTERS = 16_000_000


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def spelled_bytes() -> dict[str, int]:
    """The character that byte-level vocabularies use for each byte: itself if printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


def ranked_encoding(definition: str) -> tiktoken.Encoding | None:
    """The same tokenizer for tiktoken; None if it splits, prepares or merges in another way."""
    own = json.loads(definition)
    model, split = own["model"], own.get("pre_tokenizer") or {}
    vocabulary = model.get("vocab")
    merges = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model.get("merges", [])]
    if (model.get("type", "BPE") != "BPE" or own.get("normalizer") or split.get("type") != "ByteLevel"
            or split.get("add_prefix_space") or not split.get("use_regex", True) or model.get("dropout")):
        return None
    ids = [vocabulary[m] for m in merges]
    if ids != sorted(set(ids)):
        return None
    special = {t["content"] for t in own.get("added_tokens", [])}
    spelled = spelled_bytes()
    ranks = {bytes(spelled[c] for c in name): i for name, i in vocabulary.items() if name not in special}
    return tiktoken.Encoding("ranked", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class _Numbered(dict):
    """Numbers its keys in the order in which they are first asked for, and lists the new ones."""

    def __init__(self, numbers: list[str], prefix: str):
        super().__init__()
        self.numbers, self.prefix = numbers, prefix

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self.numbers)
        self.numbers.append(self.prefix + piece)
        return number


class Encoder:
    """Encodes texts with the tokenizer whose JSON definition is given."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        #: UTF-8 bytes that each id stands for (the vocabulary spells every byte as one character).
        self.bytes = np.array([len(n) for n in names], np.int64)
        #: Ids that end a sentence or a line; the vocabulary spells a line feed as Ċ.
        self.closes = np.array([n.endswith((".", "!", "?", "…", "Ċ")) for n in names])
        self._ranked = ranked_encoding(definition)
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile("|".join(added) or "(?!)")
        self._forget()

    def _encode(self, piece: str) -> list[int]:
        if self._ranked and not self._added.search(piece):
            return self._ranked.encode_ordinary(piece)
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._pieces: list[str] = []
        self._first, self._next = _Numbered(self._pieces, ""), _Numbered(self._pieces, " ")
        self._ids = np.empty(0, np.uint32)
        self._ends = np.zeros(1, np.int64)
        self._characters = 0

    def _learn(self) -> None:
        new = self._pieces[len(self._ends) - 1:]
        if new:
            ids: list[int] = []
            ends = []
            for piece in new:
                ids += self._encode(piece)
                ends.append(len(ids))
                self._characters += len(piece)
            self._ends = np.concatenate([self._ends, np.array(ends) + self._ends[-1]])
            self._ids = np.concatenate([self._ids, np.array(ids, np.uint32)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the offsets of each text in it."""
        if len(self._pieces) > MOST_PIECES or self._characters > MOST_CHARACTERS:
            self._forget()
        numbers: list[int] = []
        pieces_at = [0]
        for text in texts:
            if not text:
                pass
            elif IRREGULAR.search(text):
                numbers.append(self._first[text])
            else:
                head, *rest = text.split(" ")
                numbers.append(self._first[head])
                numbers.extend(map(self._next.__getitem__, rest))
            pieces_at.append(len(numbers))
        self._learn()
        number = np.array(numbers, np.int64)
        starts = self._ends[number]
        ends = np.concatenate([[0], np.cumsum(self._ends[number + 1] - starts)])
        ids = self._ids[np.repeat(starts - ends[:-1], np.diff(ends)) + np.arange(ends[-1])]
        return ids, ends[pieces_at]


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder for each definition and process; what it has learned serves all tasks there."""
    return Encoder(definition)
