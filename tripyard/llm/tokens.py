"""Token ids of texts, from a published tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

WORD_TOKENIZER = "word_bpe_49k.json"

# After so many words a worker forgets those that it has not met since it last did; this costs time but never changes an id.
MAX_KNOWN_WORDS = 400_000

BYTES_AT_ONCE = 4 << 20

# Tokenizers that split letters from marks give a word with these behind it the ids of the letters, then those of the marks.
MARKS = ",.;:!?*#$%&|"

# How Arrow stores where each string of an array begins.
EDGE = {pa.string(): np.int32, pa.large_string(): np.int64}

# Stands alone between new words that are encoded in one call, so their ids can be told apart.
SEPARATOR = "\x02"


def tokenizer_path(path: str | None = None, name: str = WORD_TOKENIZER) -> str:
    """``path``, or the file ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts as the tokenizer file does, without its special tokens around a text.

    Where the tokenizer's own rules drop white space, a word's ids do not depend on its neighbours.  Each
    distinct word is then encoded once per worker and texts are put together from known words.  Other tokenizers
    encode every text whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        rules = spec.get("pre_tokenizer") or {}
        first = (rules.get("pretokenizers") or [rules])[0]
        pattern = (first.get("pattern") or {}).get("Regex", "")
        drops_space = first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert")
        between = self._ids([SEPARATOR])[0]
        # Look-around could make a word's ids depend on its neighbours, and so could a special token with a space.
        self.by_word = (drops_space and "(?" not in pattern and len(between) == 1
                        and not any(re.search(r"\s", t["content"]) for t in spec.get("added_tokens", [])))
        self.separator_id = between[0]
        suffix = spec["model"].get("end_of_word_suffix")
        last = [i for t, i in self.tokenizer.get_vocab().items() if suffix and t.endswith(suffix)]
        self.ends_piece = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_piece[last] = True
        self.splits_marks = r"[\p{L}]+|" in pattern and r"|[^\s\p{L}\p{N}]+" in pattern
        self.words: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _lookup(self, words: pa.Array) -> pa.Array:
        """The ids of each of these distinct words, which hold no space."""
        if len(self.words) > MAX_KNOWN_WORDS:
            self.older, self.words = self.words, {"": b""}
        one_list = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)
        names = pc.binary_join(one_list, " ")[0].as_py().split(" ")  # much faster than one string at a time
        found = list(map(self.words.get, names))
        unknown = [i for i, ids in enumerate(found) if ids is None]
        if unknown:
            new = []
            for i in unknown:
                found[i] = ids = self.older.get(names[i])
                if ids is None:
                    new.append(names[i])
                else:
                    self.words[names[i]] = ids
            if new:
                self._learn(new)
                for i in unknown:
                    if found[i] is None:
                        found[i] = self.words[names[i]]
        return pa.array(found, pa.large_binary())

    def _split_marks(self, words: pa.Array) -> pa.Array:
        """Two parts of each word, one after the other: its letters and the marks behind them, or itself and nothing."""
        letters = pc.utf8_rtrim(words, MARKS)
        sizes, cut = np.array(pc.binary_length(words)), np.asarray(pc.binary_length(letters))
        marked = np.flatnonzero(cut < sizes)
        letters = letters.take(pa.array(marked))
        # Some letters become a letter and an accent when they are normalized, and an accent belongs to the marks behind it.
        plain = pc.and_not(pc.utf8_is_alpha(pc.utf8_normalize(letters, "NFC")), pc.match_substring(letters, "\u0130"))
        marked = marked[plain.to_numpy(zero_copy_only=False)]
        sizes[marked] = cut[marked]
        edges = np.frombuffer(words.buffers()[1], EDGE[words.type])[words.offset:][:len(words) + 1]
        parts = np.append(np.column_stack([edges[:-1], edges[:-1] + sizes]).ravel(), edges[-1]).astype(edges.dtype)
        return pa.Array.from_buffers(words.type, 2 * len(words), [None, pa.py_buffer(parts), words.buffers()[2]])

    def _learn(self, new: list[str]) -> None:
        """Encodes these words together and remembers the ids of each."""
        # Words of letters alone stay in one piece, whose last id shows its end; the others need a separator.
        letters: list[str] = []
        others: list[str] = []
        for w in new:
            (letters if w.lower().isalpha() else others).append(w)
        ids = self._ids([" ".join(letters)])[0]
        ends = (np.flatnonzero(self.ends_piece[ids]) + 1).tolist()
        if len(ends) == len(letters):
            self._remember(letters, ids, [0, *ends][:-1], ends)
        else:
            others += letters
        odd = [w for w in others if SEPARATOR in w]
        self.words.update((w, ids.tobytes()) for w, ids in zip(odd, self._ids(odd)))
        others = [w for w in others if SEPARATOR not in w]
        if others:
            ids = self._ids([f" {SEPARATOR} ".join(others)])[0]
            between = np.flatnonzero(ids == self.separator_id).tolist()
            self._remember(others, ids, [0, *(b + 1 for b in between)], [*between, len(ids)])

    def _remember(self, words: list[str], ids: np.ndarray, starts: Sequence[int], ends: Sequence[int]) -> None:
        data = ids.tobytes()
        self.words.update((w, data[4 * a:4 * b]) for w, a, b in zip(words, starts, ends, strict=True))

    def encode(self, texts: Sequence[str | None] | pa.Array) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; a null text has none.

        About ``BYTES_AT_ONCE`` of text are encoded at a time, however many texts there are.
        """
        texts = pc.fill_null(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), "")
        at, room = 0, BYTES_AT_ONCE
        for i, size in enumerate(pc.binary_length(texts).to_pylist()):
            room -= size
            if room <= 0:
                yield from self._encode(texts[at:i + 1])
                at, room = i + 1, BYTES_AT_ONCE
        if at < len(texts):
            yield from self._encode(texts[at:])

    def _encode(self, texts: pa.Array) -> list[bytes]:
        if not self.by_word:
            return [ids.tobytes() for ids in self._ids(texts.to_pylist())]
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        # Every distinct word is looked up once; Arrow then puts the texts together from the words' ids.
        coded = split.flatten().dictionary_encode()
        if self.splits_marks:
            parts = self._split_marks(coded.dictionary).dictionary_encode()
            ids = self._lookup(parts.dictionary).take(parts.indices)
            edges = np.frombuffer(ids.buffers()[1], np.int64)[:len(ids) + 1:2].copy()
            ids = pa.Array.from_buffers(ids.type, len(coded.dictionary), [None, pa.py_buffer(edges), ids.buffers()[2]])
        else:
            ids = self._lookup(coded.dictionary)
        ids = ids.take(coded.indices)
        edges = np.asarray(split.offsets) - split.offsets[0].as_py()
        places = np.frombuffer(ids.buffers()[1], np.int64)[edges].tolist()
        data = ids.buffers()[2] or b""
        return [bytes(data[a:b]) for a, b in zip(places, places[1:])]


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of ``path``, kept by each Python worker across its tasks."""
    return TextEncoder(path)
