"""Subword encoding whose pieces keep their byte spans in the original text.

A subword model first normalises a text: its compiled character map replaces the longest
matching prefix at each position, white space may collapse, and spaces become a visible mark.
`Normaliser` repeats those steps and records which original byte every normalised byte came
from, so each piece of the encoded text projects back to the bytes it stands for.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tillstar.llm.staging import lists, map_batches

SPACE_MARK = "▁".encode()
NORMAL_PIECE, UNKNOWN_PIECE, CONTROL_PIECE, BYTE_PIECE = 1, 2, 3, 6


def read_character_map(blob: bytes) -> dict[bytes, bytes]:
    """The replacements in a model's compiled character map.

    The map is a double-array trie over UTF-8 bytes (its size first) followed by the
    null-terminated replacement strings that the trie's leaves point to.
    """
    if not blob:
        return {}
    (size,) = struct.unpack_from("<I", blob)
    units = np.frombuffer(blob, dtype="<u4", count=size // 4, offset=4).tolist()
    texts = blob[4 + size:]
    found, open_nodes = {}, [(b"", 0)]
    while open_nodes:
        prefix, node = open_nodes.pop()
        unit = units[node]
        base = node ^ ((unit >> 10) << ((unit & 512) >> 6))
        if prefix and unit & 256:
            at = units[base] & 0x7FFFFFFF
            found[prefix] = texts[at:texts.index(b"\0", at)]
        for byte in range(1, 256):
            child = base ^ byte
            if child < len(units) and units[child] & 0x800000FF == byte:
                open_nodes.append((prefix + bytes([byte]), child))
    return found


class Normaliser:
    """Normalises texts as a subword model does and keeps the alignment."""

    def __init__(self, spec):
        self.spec = spec
        self.map = read_character_map(spec.precompiled_charsmap)
        self.longest = max(map(len, self.map), default=0)
        firsts = sorted({key[:1] for key in self.map})
        self.starts = re.compile(b"[" + b"".join(map(re.escape, firsts)) + b"]") if firsts else None

    def _mapped(self, raw: bytes) -> tuple[bytes, np.ndarray]:
        if not self.starts or not self.starts.search(raw):
            return raw, np.arange(len(raw))
        out, sources, done, at = [], [], 0, self.starts.search(raw)
        while at:
            i = at.start()
            key = next((raw[i:i + n] for n in range(min(self.longest, len(raw) - i), 0, -1) if raw[i:i + n] in self.map), None)
            if key is None:
                at = self.starts.search(raw, i + 1)
                continue
            out += [raw[done:i], self.map[key]]
            sources += [np.arange(done, i), np.full(len(self.map[key]), i)]
            done = i + len(key)
            at = self.starts.search(raw, done)
        return b"".join([*out, raw[done:]]), np.concatenate([*sources, np.arange(done, len(raw))])

    def __call__(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised bytes, and for each of them (and the end) its offset in the text's UTF-8."""
        raw = text.encode()
        out, source = self._mapped(raw)
        if self.spec.remove_extra_whitespaces:
            codes = np.frombuffer(out, dtype=np.uint8)
            blank = codes == 32
            keep = ~blank
            keep[1:] |= ~blank[:-1]
            if keep.size:
                keep[0] = not blank[0]
                last = np.flatnonzero(~blank)
                keep[last[-1] + 1 if last.size else 0:] = False
            out, source = codes[keep].tobytes(), source[keep]
        if not out:
            return b"", np.array([len(raw)])
        if self.spec.escape_whitespaces:
            width = np.where(np.frombuffer(out, dtype=np.uint8) == 32, len(SPACE_MARK), 1)
            out, source = out.replace(b" ", SPACE_MARK), np.repeat(source, width)
        if self.spec.add_dummy_prefix:
            mark = SPACE_MARK if self.spec.escape_whitespaces else b" "
            out, source = mark + out, np.concatenate([np.full(len(mark), source[0]), source])
        return out, np.append(source, len(raw))


class Encoder:
    """A subword model with the byte spans of its pieces."""

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        if not proto.trainer_spec.byte_fallback or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("spans need a model with byte fallback and word marks in front")
        self.pieces = SentencePieceProcessor(model_proto=model)
        self.normalise = Normaliser(proto.normalizer_spec)
        self.width = np.array([1 if p.type == BYTE_PIECE else len(p.piece.encode()) for p in proto.pieces])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and the first and the end byte of each piece in the text's UTF-8."""
        ids = np.array(self.pieces.encode(text), dtype=np.int32)
        normal, source = self.normalise(text)
        ends = np.cumsum(self.width[ids]) if len(ids) else np.zeros(0, dtype=np.int64)
        if len(normal) != (ends[-1] if len(ids) else 0):
            raise ValueError("the pieces don't tile the normalised text")
        return ids, source[ends - self.width[ids]], source[ends]


@lru_cache(maxsize=2)
def encoder(model: bytes) -> Encoder:
    return Encoder(model)


def encode_documents(docs: DataFrame, model_file: str, decode: bool = False) -> DataFrame:
    """Encode every whole text: doc_id, ids, starts, ends (byte spans), and decoded if asked for.

    `model_file` is read by the caller's process and sent along with the tasks. A null or empty
    text has no pieces and decodes to an empty text. Repeated rows are encoded each; other
    columns of `docs` are not read.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def make():
        own = encoder(model)

        def each(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids, starts, ends = zip(*(own.encode(t or "") for t in batch.column(1).to_pylist()))
            out = {"doc_id": batch.column(0), "ids": lists(ids, pa.int32()),
                   "starts": lists(starts, pa.int64()), "ends": lists(ends, pa.int64())}
            if decode:
                out["decoded"] = pa.array([own.pieces.decode(i.tolist()) if len(i) else "" for i in ids], pa.string())
            return pa.RecordBatch.from_pydict(out)

        return each

    schema = "doc_id bigint, ids array<int>, starts array<bigint>, ends array<bigint>" + ", decoded string" * decode
    return map_batches(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), make, schema)


def encoding_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document the number of ids, digests of the ids and of the decoded text, and the bytes its pieces cover."""
    coded = encode_documents(docs, model_file, decode=True)
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("ends", F.lit(-1)) - F.try_element_at("starts", F.lit(1)), F.lit(0)).alias("covered_bytes"),
    )
