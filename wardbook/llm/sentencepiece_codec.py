"""SentencePiece encoding and decoding on the tokenizers library.

The model file is parsed and its parts are rebuilt there: normaliser, word marker,
scores or merges, and byte fallback. Texts are encoded in runs of whole words: the
work for a run grows faster than its length. Nothing is kept from one text to the next.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Regex, Tokenizer, models, normalizers

from wardbook.llm.tables import tidy

_MARK = "▁"
#: About a thousand characters, up to the end of a word.
_RUN = re.compile(f"(?s).{{1,1000}}{_MARK}*[^{_MARK}]*")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")


def _merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """All pairs of pieces that form a piece, best score first."""
    found = [
        (-score, piece[:i], piece[i:])
        for piece, score in scores.items()
        for i in range(1, len(piece))
        if piece[:i] in scores and piece[i:] in scores
    ]
    return [(left, right) for _, left, right in sorted(found, key=lambda x: x[0])]


class Codec:
    """Encodes and decodes texts with the model in a SentencePiece file's bytes."""

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        kinds, spec = ModelProto.SentencePiece, proto.normalizer_spec
        usable = {p.piece: p.score for p in proto.pieces if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        unknown = next(i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN)
        fallback = proto.trainer_spec.byte_fallback
        if proto.trainer_spec.model_type == proto.trainer_spec.BPE:
            ids = {p.piece: i for i, p in enumerate(proto.pieces)}
            kind = models.BPE(ids, _merges(usable), unk_token=proto.pieces[unknown].piece, fuse_unk=True, byte_fallback=fallback)
        elif proto.trainer_spec.model_type == proto.trainer_spec.UNIGRAM:
            kind = models.Unigram([(p.piece, p.score) for p in proto.pieces], unknown, fallback)
        else:
            raise ValueError("only BPE and unigram models can be rebuilt")
        self._tokenizer = Tokenizer(kind)
        steps = [normalizers.Precompiled(spec.precompiled_charsmap)] if spec.precompiled_charsmap else []
        if spec.remove_extra_whitespaces:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        self._prefix = " " if spec.add_dummy_prefix else ""
        self._normalizer = normalizers.Sequence(steps) if steps else None
        # Words can be encoded apart if no piece reaches into the next word.
        self._apart = not any(re.search(f"[^{_MARK}]{_MARK}", piece) for piece in usable)
        self._bytes = [
            b"" if p.type == kinds.CONTROL else bytes.fromhex(_BYTE.fullmatch(p.piece)[1]) if p.type == kinds.BYTE
            else b" \xe2\x81\x87 " if p.type == kinds.UNKNOWN else p.piece.replace(_MARK, " ").encode()
            for p in proto.pieces
        ]

    def normalised(self, text: str) -> str:
        """The text as the model sees it, with spaces for word markers and without the one it adds in front."""
        return self._normalizer.normalize_str(text) if self._normalizer else text

    def encode(self, text: str) -> np.ndarray:
        """The ids of the text."""
        text = self.normalised(text)
        text = (self._prefix + text).replace(" ", _MARK) if text else ""
        runs = _RUN.findall(text) if self._apart else [text] * bool(text)
        parts = (runs[i : i + 64] for i in range(0, len(runs), 64))  # tokens take much memory until their call ends
        found = (run.ids for part in parts for run in self._tokenizer.encode_batch_fast(part, add_special_tokens=False))
        return np.fromiter(chain.from_iterable(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; equals the normalised text if that was encoded."""
        text = b"".join(map(self._bytes.__getitem__, ids.tolist())).decode(errors="replace")
        return text.removeprefix(self._prefix)


def _encode(shared, verify: bool):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for every core already
        codec = Codec(shared.value)
        original = SentencePieceProcessor(model_proto=shared.value) if verify else None
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [text or "" for text in part.column("text").to_pylist()]
                ids = [codec.encode(text) for text in texts]
                restored = [codec.decode(i) == codec.normalised(t) for i, t in zip(ids, texts, strict=True)]
                same = [np.array_equal(i, original.encode_as_numpy(t)) for i, t in zip(ids, texts, strict=True)] if verify else [None] * len(ids)
                columns = [part.column("id"), pa.array(ids, pa.list_(pa.int32())), pa.array(restored, pa.bool_()), pa.array(same, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "ids", "restored", "parity"])

    return encode


def encoded(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", verify: bool = True) -> DataFrame:
    """Token ids of every text under a SentencePiece model.

    Returns one row per input row: the id, ``n_tokens``, ``ids``, ``restored``
    (decoding the ids gives the normalised text) and ``parity`` (the
    sentencepiece library gives the same ids; null without ``verify``).

    Null and empty texts have no tokens. Repeated rows and rows without an id are
    encoded like any other. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = f"id {docs.schema['id'].dataType.simpleString()}, ids array<int>, restored boolean, parity boolean"
    found = docs.mapInArrow(tidy(_encode(shared, verify)), schema)
    return found.select(F.col("id").alias(id_col), F.size("ids").alias("n_tokens"), "ids", "restored", "parity")
