"""Token ids of texts, computed inside Spark tasks from Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
# Text handled at once, which bounds a task's memory; a longer text is handled alone.
SLICE_BYTES = 4 << 20


def default_tokenizer() -> str:
    """Path of the tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def text_slices(batch: pa.RecordBatch, text_col: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive row ranges of a batch that hold about ``most`` bytes of text each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False), dtype="i8")
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


class WordTokenizer:
    """A tokenizer that treats every white-space separated word on its own, with the ids of known words kept.

    It fits tokenizer files that split texts at white space and drop it, as word-end
    vocabularies do. Then a text's ids are those of its words, end to end.
    """

    # Words whose ids are kept, about 200 MB; when full, it starts anew.
    MOST_KNOWN = 1_000_000

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.width = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.known: dict[str, bytes] = {}

    def _plain(self, word: str) -> bytes:
        """Ids of a word of ASCII letters, which is one piece for the merge rules."""
        found = self.known.get(word)
        if found is None:
            found = np.array([t.id for t in self.tokenizer.model.tokenize(word.lower())], self.width).tobytes()
            self.known[word] = found
        return found

    def _learn(self, words: list[str]) -> None:
        if len(self.known) + len(words) > self.MOST_KNOWN:
            self.known.clear()
        for mark in (".", ","):
            self.known.setdefault(mark, self._whole([mark])[0])
        others = []
        for word in words:
            if word.isascii() and word.isalpha():
                self._plain(word)
            elif word[-1:] in (".", ",") and word.isascii() and word[:-1].isalpha():
                self.known[word] = self._plain(word[:-1]) + self.known[word[-1]]
            else:
                others.append(word)
        self.known.update(zip(others, self._whole(others), strict=True))

    def _whole(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(x.ids, self.width).tobytes() for x in found]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each text followed by ``end_id``, and the number of ids of each; NULL is empty."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        unknown = [w for w in distinct if w not in self.known]
        if unknown:
            self._learn(unknown)
        pieces = [self.known.get(w) for w in distinct]
        if None in pieces:  # words that went when the store was emptied
            self._learn([w for w, p in zip(distinct, pieces, strict=True) if p is None])
            pieces = [p if p is not None else self.known[w] for w, p in zip(distinct, pieces, strict=True)]
        ids = np.frombuffer(b"".join(pieces), self.width)
        size = np.fromiter(map(len, pieces), "i8", len(pieces)) // ids.itemsize
        first = np.cumsum(size) - size
        at = coded.indices.to_numpy(zero_copy_only=False)
        taken = size[at]
        ends = np.concatenate([[0], np.cumsum(taken)])
        flat = ids[np.repeat(first[at] - ends[:-1], taken) + np.arange(ends[-1])]
        bounds = ends[np.asarray(words.offsets) - words.offsets[0].as_py()]
        return np.insert(flat, bounds[1:], end_id), np.diff(bounds) + 1


_loaded: dict[str, WordTokenizer] = {}


def tokenizer_of(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once per Python worker."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]


def binary_rows(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value per count, cut from the bytes of ``values`` in order."""
    offsets = np.concatenate([[0], np.cumsum(counts * values.itemsize)]).astype("i4")
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(values)])
