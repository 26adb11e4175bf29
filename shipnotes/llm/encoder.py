"""Token ids of whole texts, with the ids of repeated words looked up instead of recomputed."""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import os
from collections.abc import Iterator

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

# Bytes of text encoded at a time, which bounds the memory an encoding takes.
SLICE_BYTES = 1 << 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def definition_digest(definition: str) -> str:
    """The version of a tokenizer: a digest of its whole definition."""
    return hashlib.sha256(definition.encode()).hexdigest()


def drops_white_space(definition: str) -> bool:
    """Whether a tokenizer treats the words between white space one by one.

    True if white space only separates words: it is never part of a token, and
    no added token holds any. The ids of a text are then those of its words.
    """
    d = json.loads(definition)
    steps = [d.get("pre_tokenizer") or {}]
    steps = steps[0].get("pretokenizers", steps)
    first = steps[0] if steps else {}
    return (
        first.get("type") == "Split"
        and first.get("behavior") == "Removed"
        and first.get("invert") is True
        and "|[^\\s\\p{L}\\p{N}]+" in first["pattern"].get("Regex", "")
        and " ?" not in first["pattern"]["Regex"]
        and not any(c.isspace() for t in d.get("added_tokens", []) for c in t["content"])
        and not d.get("post_processor")
    )


class _Words(dict):
    """Numbers words in the order they are first seen, and lists the new ones."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        n = self[word] = len(self)
        return n


class Encoder:
    """Encodes texts with a ``tokenizers`` definition, without added special tokens.

    For tokenizers that drop white space each distinct word is encoded once and
    its ids are kept, for up to ``most_words`` words; after that the store
    starts afresh. Other tokenizers encode every text whole.
    """

    def __init__(self, definition: str, most_words: int = 1_000_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = drops_white_space(definition)
        self.most_words = most_words
        self._forget()

    def _forget(self) -> None:
        self.words = _Words()
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)  # of each word's ids, and their end

    def _learn(self) -> None:
        """Encode the words seen for the first time."""
        new, self.words.new = self.words.new, []
        ids, ends = [self.ids], [self.starts]
        for i in range(0, len(new), 20_000):
            some = [w.decode() for w in new[i : i + 20_000]]
            e = self.tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            sizes = np.bincount(np.array(e.word_ids, np.int64), minlength=len(some))
            ids.append(np.array(e.ids, np.uint32))
            ends.append(ends[-1][-1] + np.cumsum(sizes))
        self.ids, self.starts = np.concatenate(ids), np.concatenate(ends)

    def _slices(self, texts: list[str | None]) -> Iterator[list[bytes]]:
        """The texts as UTF-8, in lists of about :data:`SLICE_BYTES`."""
        some, size = [], 0
        for t in texts:
            some.append((t or "").encode())
            size += len(some[-1])
            if size >= SLICE_BYTES:
                yield some
                some, size = [], 0
        if some:
            yield some

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, in order; a null text has none."""
        for some in self._slices(texts):
            if not self.by_word:
                for e in self.tokenizer.encode_batch([b.decode() for b in some], add_special_tokens=False):
                    yield np.array(e.ids, np.uint32)
                continue
            words, ends = self._numbered(some)
            starts, sizes = self.starts[words], self.starts[words + 1] - self.starts[words]
            upto = np.concatenate([[0], np.cumsum(sizes)])
            ids = self.ids[np.repeat(starts - upto[:-1], sizes) + np.arange(upto[-1])]
            yield from np.split(ids, upto[ends[:-1]])

    def count(self, texts: list[str | None]) -> Iterator[int]:
        """The number of ids of each text, in order."""
        for some in self._slices(texts):
            if not self.by_word:
                for e in self.tokenizer.encode_batch_fast([b.decode() for b in some], add_special_tokens=False):
                    yield len(e)
                continue
            words, ends = self._numbered(some)
            upto = np.concatenate([[0], np.cumsum(self.starts[words + 1] - self.starts[words])])
            yield from np.diff(upto[ends], prepend=0).tolist()

    def _numbered(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words of the texts, and where each text's words end."""
        if len(self.words) > self.most_words:
            self._forget()
        split = [t.split() for t in texts]  # bytes split at ASCII white space alone
        ends = np.cumsum([len(w) for w in split])
        numbers = map(self.words.__getitem__, itertools.chain.from_iterable(split))
        words = np.fromiter(numbers, np.int64, int(ends[-1]))
        if self.words.new:
            self._learn()
        return words, ends


@functools.lru_cache(maxsize=1)
def _encoder(digest: str, get) -> Encoder:
    return Encoder(get.definition())


class SharedTokenizer:
    """A tokenizer's definition, sent to every executor once (a few MB at most).

    Python workers outlive their tasks, so a worker keeps its encoder and the
    words it has learnt from one task to the next.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        definition = read_definition(path)
        self.digest = definition_digest(definition)
        self._value: Broadcast = spark.sparkContext.broadcast(definition)

    def definition(self) -> str:
        return self._value.value

    def __eq__(self, other: object) -> bool:
        return isinstance(other, SharedTokenizer) and other.digest == self.digest

    def __hash__(self) -> int:
        return hash(self.digest)

    def encoder(self) -> Encoder:
        return _encoder(self.digest, self)
