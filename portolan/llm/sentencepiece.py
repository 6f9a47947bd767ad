"""Encode and decode texts with a SentencePiece model, run by the tokenizers library.

The model's protobuf is read here and its parts are rebuilt: the normaliser, the marker
that stands for spaces, piece scores (as they are for unigram models, as merge order for
BPE models) and byte fallback. Texts are encoded in multithreaded batches. Parity with the
sentencepiece library is verified on texts of the caller's choice.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from portolan.llm.wordwise import WordEncoder
from portolan.llm.workers import received, send

SPACE = "▁"
_UNIGRAM, _BPE = 1, 2
_NORMAL, _CONTROL, _USER_DEFINED = 1, 3, 4


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes | float]]:
    """The fields of a protobuf message: number and value; nested messages stay bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        elif kind == 2:
            size = varint()
            yield number, data[at : at + size]
            at += size
        elif kind in (1, 5):
            size = 8 if kind == 1 else 4
            yield number, struct.unpack("<d" if kind == 1 else "<f", data[at : at + size])[0]
            at += size
        else:
            raise ValueError("not a SentencePiece model")


def tokenizer_from_model(model: bytes) -> tuple[str, bool]:
    """The tokenizers library's JSON for a SentencePiece model file, and whether words may be encoded apart.

    They may if no piece has the space marker behind another character and no white space
    is removed or added but the marker in front of the text."""
    pieces: list[tuple[str, float, int]] = []
    trainer, normaliser = {}, {}
    for number, value in _fields(model):
        if number == 1:
            piece = dict(_fields(value))
            pieces.append((piece[1].decode(), piece.get(2, 0.0), piece.get(3, _NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
        elif number == 3:
            normaliser = dict(_fields(value))
    kind, fallback, unknown = trainer.get(3, _UNIGRAM), bool(trainer.get(35, 0)), trainer.get(40, 0)
    prefix, squeeze, charsmap = normaliser.get(3, 1), normaliser.get(4, 1), normaliser.get(2, b"")
    if kind == _UNIGRAM:
        tokenizer = Tokenizer(models.Unigram([(p, s) for p, s, _ in pieces], unk_id=unknown, byte_fallback=fallback))
    elif kind == _BPE:
        ids = {p: i for i, (p, _, _) in enumerate(pieces)}
        joined = [(score, p) for p, score, how in pieces if how == _NORMAL and len(p) > 1]
        merges = [(p[:k], p[k:]) for _, p in sorted(joined, key=lambda x: -x[0]) for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids]
        tokenizer = Tokenizer(models.BPE(ids, merges, unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=fallback))
    else:
        raise ValueError("only unigram and BPE models are supported")
    steps = [normalizers.Precompiled(charsmap)] if charsmap else []
    steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")] if squeeze else []
    steps += [normalizers.Prepend(SPACE)] if prefix else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    inner = any(SPACE in p.lstrip(SPACE) for p, _, _ in pieces)
    if not inner:
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}*[^{SPACE}]+|{SPACE}+"), "isolated")
    tokenizer.add_special_tokens([AddedToken(p, normalized=False, special=True) for p, _, how in pieces if how == _CONTROL])
    tokenizer.add_tokens([AddedToken(p, normalized=True) for p, _, how in pieces if how == _USER_DEFINED])
    strip = [decoders.Strip(" ", 1, 0)] if prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
    return tokenizer.to_str(), bool(prefix) and not squeeze and not inner and not charsmap


class PieceEncoder:
    """Encodes whole texts; broadcast one to the tasks. ``model`` holds the bytes of the model file."""

    def __init__(self, model: bytes):
        self.tokenizer_json, self.apart = tokenizer_from_model(model)
        self.words = WordEncoder(self.tokenizer_json, spaces_only=True, special_as_text=True)
        self.prefixed = '"Prepend"' in self.tokenizer_json
        vocabulary = Tokenizer.from_str(self.tokenizer_json).get_vocab()
        byte = re.compile("<0x([0-9A-F]{2})>")
        by_id = {i: byte.fullmatch(piece) or piece.replace(SPACE, " ").encode() for piece, i in vocabulary.items()}
        self.pieces = [x if isinstance(x, bytes) else bytes.fromhex(x[1]) for _, x in sorted(by_id.items())]
        self._whole: Tokenizer | None = None

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_whole": None}

    @property
    def whole(self) -> Tokenizer:
        if self._whole is None:
            self._whole = Tokenizer.from_str(self.tokenizer_json)
            self._whole.encode_special_tokens = True
        return self._whole

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another and the number of ids of each text.

        Words are looked up apart where that gives the same ids; texts with a space at an
        end or next to another are encoded whole."""
        spaced = pc.match_substring_regex(texts, "^ |  | $|^$").to_numpy(zero_copy_only=False).astype(bool)
        if not self.apart:
            spaced[:] = True
        if not spaced.any():
            return self.words.encode(texts)
        found: list[np.ndarray | None] = [None] * len(texts)
        near, far = np.flatnonzero(~spaced), np.flatnonzero(spaced)
        if len(near):
            ids, lengths = self.words.encode(texts.take(pa.array(near)))
            for i, part in zip(near, np.split(ids, np.cumsum(lengths)[:-1])):
                found[i] = part
        for i, encoded in zip(far, self.whole.encode_batch_fast(texts.take(pa.array(far)).to_pylist(), add_special_tokens=False)):
            found[i] = np.array(encoded.ids, "<i4")
        return np.concatenate(found), np.array([len(x) for x in found])

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that are no UTF-8 become replacement characters."""
        text = b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefixed and text.startswith(" ") else text


def encode_documents(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ids under a SentencePiece model, decoded again to verify them.

    Returns the id column, ``token_ids``, ``n_tokens`` and ``round_trip``: whether decoding
    the ids gives the text back. Null texts count as empty and have no ids. Repeated
    documents are encoded each; other columns are not read."""
    encoder = send(docs.sparkSession, PieceEncoder(model))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                ids, lengths = received(encoder).encode(some.column(1))
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                per_text = np.split(ids, offsets[1:-1])
                texts = some.column(1).to_pylist()
                same = [received(encoder).decode(x) == text for x, text in zip(per_text, texts)]
                columns = [some.column(0), pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())), pa.array(lengths, pa.int64()), pa.array(same)]
                yield pa.RecordBatch.from_arrays(columns, [id_col, "token_ids", "n_tokens", "round_trip"])

    slim = docs.select(id_col, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kind = slim.schema[0].dataType.simpleString()
    return slim.mapInArrow(coded, f"`{id_col}` {kind}, token_ids array<int>, n_tokens long, round_trip boolean")


def differing_texts(texts: Sequence[str], model: bytes) -> list[str]:
    """Those of ``texts`` whose ids differ from the sentencepiece library's."""
    from sentencepiece import SentencePieceProcessor

    ids, lengths = PieceEncoder(model).encode(pa.array(texts, pa.string()))
    expected = SentencePieceProcessor(model_proto=model).encode(list(texts), num_threads=1)
    return [t for t, a, b in zip(texts, np.split(ids, np.cumsum(lengths)[:-1]), expected) if a.tolist() != b]
