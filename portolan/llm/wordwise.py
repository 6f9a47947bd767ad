"""Tokenise whole texts word by word with the tokenizers library, remembering words seen before."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer


class WordEncoder:
    """Token ids of texts, from a tokenizer that never joins what white space separates.

    Broadcast one to the tasks: each Python worker then builds the tokenizer once and keeps
    its memory of words, ``max_characters`` in all at most, from task to task. With
    ``spaces_only`` words are what single spaces separate, for tokenizers to which other white
    space is text. With ``special_as_text`` the names of special tokens are encoded as any other text."""

    def __init__(self, tokenizer_json: str, spaces_only: bool = False, special_as_text: bool = False, max_characters: int = 6_000_000):
        self.tokenizer_json, self.spaces_only, self.special_as_text = tokenizer_json, spaces_only, special_as_text
        self.max_characters = max_characters
        self._known: dict[str, bytes] | None = None

    def __getstate__(self) -> dict:
        return {**{k: v for k, v in self.__dict__.items() if k != "_tokenizer"}, "_known": None}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and the number of ids of each text; a null text has none."""
        words = pc.split_pattern(texts, " ") if self.spaces_only else pc.ascii_split_whitespace(texts)
        held = pc.fill_null(pc.list_value_length(words), 0).to_numpy(zero_copy_only=False)
        coded = pc.dictionary_encode(pc.list_flatten(words))
        parts = self._ids(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        starts, ids = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(parts), "<i4")
        word = coded.indices.to_numpy()
        length = sizes[word]
        ends = np.cumsum(length)
        every = np.repeat(starts[word] - (ends - length), length)
        every += np.arange(len(every))
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(held)])]
        return ids[every], np.diff(bounds)

    def _ids(self, words: list[str]) -> list[bytes]:
        if self._known is None:
            self._known, self._held, self._tokenizer = {}, 0, Tokenizer.from_str(self.tokenizer_json)
            self._tokenizer.encode_special_tokens = self.special_as_text
        new = [word for word in words if word not in self._known]
        self._held += sum(map(len, new))
        if self._held > self.max_characters:
            self._known, self._held, new = {}, sum(map(len, words)), words
        for start in range(0, len(new), 5000):
            some = new[start : start + 5000]
            encoded = self._tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self._known.update((word, np.array(e.ids, "<i4").tobytes()) for word, e in zip(some, encoded))
        return [self._known[word] for word in words]
