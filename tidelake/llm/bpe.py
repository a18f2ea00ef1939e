"""Byte-level BPE encoding with reuse of content-defined chunks.

A hash of the bytes before a space decides whether a document is cut there, so
passages that documents share are cut alike. Each distinct chunk is encoded and
decoded once while it stays in the task's store. Where two chunks meet, the words on
both sides are encoded together: if a token crosses the cut, the chunks are joined
and encoded again, until the ids agree with those of the whole text.
"""

from __future__ import annotations

import hashlib
import json
import re
from struct import pack

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tidelake.llm.common import map_texts, text_bytes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters outside these classes may be split differently by another regex engine.
RARE = re.compile(r"[^\t\n\r -~¡-ɏ]")
STORE_BYTES = 128 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def byte_of_char() -> dict[str, int]:
    """The printable stand-in of each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ChunkCodec:
    """Encodes and decodes whole texts through a store of chunks."""

    def __init__(self, tokenizer_json: str, chunk_bytes: int = 1024):
        spec = json.loads(tokenizer_json)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        table = byte_of_char()
        vocab = {t: i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.tokens = {i: bytes(map(table.__getitem__, t)) for t, i in vocab.items()}
        self.fast = tiktoken.Encoding(
            "byte_bpe", pat_str=PATTERN, mergeable_ranks={b: i for i, b in self.tokens.items()}, special_tokens=special
        )
        self.tokens |= {i: t.encode() for t, i in special.items()}
        self.special = list(special)
        self.exact = Tokenizer.from_str(tokenizer_json)
        self.exact.no_truncation()
        self.exact.no_padding()
        # about one word in so many ends a chunk
        self.rate = np.uint64(2**64 // max(1, chunk_bytes // 6))
        self.store: dict[bytes, tuple[bytes, bytes]] = {}
        self.held = 0

    def ids(self, text: str) -> list[int]:
        return self.fast.encode_ordinary(text) if self.usual(text) else self.exact.encode(text, add_special_tokens=False).ids

    def usual(self, text: str) -> bool:
        """Whether both libraries surely encode ``text`` alike."""
        return not (RARE.search(text) or any(map(text.__contains__, self.special)))

    def packed(self, ids: list[int]) -> tuple[bytes, bytes]:
        """Ids as little-endian 32-bit integers, and the bytes they decode to."""
        return pack(f"<{len(ids)}I", *ids), self.fast.decode_bytes(ids)

    def chunk(self, raw: bytes) -> tuple[bytes, bytes]:
        """Packed ids and decoded bytes of a chunk, from the store if it was seen before."""
        found = self.store.get(raw)
        if found is None:
            ids, out = self.packed(self.ids(raw.decode()))
            found = ids, raw if out == raw else out  # one copy in the store
            self.held += 2 * len(raw) + len(ids)
            if self.held > STORE_BYTES:
                self.store.clear()
                self.held = 0
            self.store[raw] = found
        return found

    def crosses(self, left: bytes, right: bytes) -> bool:
        """Whether a token of the words at the cut lies on both sides of it."""
        # a token may begin with the space before its word, but never ends before a space
        tail = left[max(0, left.rfind(b" ", 0, len(left.rstrip(b" ")))) :]
        stop = right.find(b" ", len(right) - len(right.lstrip(b" ")))
        head = right if stop < 0 else right[:stop]
        at, cut = 0, len(tail)
        for i in self.ids((tail + head).decode()):
            if at >= cut:
                break
            at += len(self.tokens[i])
        return at != cut

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Positions of single spaces, the eight bytes before which hash below the rate."""
        at = np.flatnonzero(data == 32)
        at = at[(at >= 8) & (at < len(data) - 1)]
        at = at[(data[at - 1] > 32) & (data[at + 1] > 32)]
        window = np.zeros(len(at), np.uint64)
        for k in range(8):
            window = (window << np.uint64(8)) | data[at - 8 + k]
        window = (window ^ (window >> np.uint64(29))) * MIX
        return at[((window ^ (window >> np.uint64(32))) * MIX) < self.rate]

    def encode(self, raw: bytes, cuts: list[int]) -> tuple[bytes, bytes]:
        """Ids and decoded bytes of a text that is cut at the given positions."""
        bounds = [0, *cuts, len(raw)]
        parts: list[bytes] = []
        for a, b in zip(bounds, bounds[1:]):
            part = raw[a:b]
            while parts and self.crosses(parts[-1], part):
                part = parts.pop() + part
            parts.append(part)
        done = [self.chunk(p) for p in parts]
        return b"".join(d[0] for d in done), b"".join(d[1] for d in done)


def encode_decode(docs: DataFrame, tokenizer_json: str, text: str = "text", digests: bool = False) -> DataFrame:
    """``docs`` with the token ids of every whole text and the text they decode to.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file. Adds
    ``n_tokens``, ``ids`` (binary, little-endian unsigned 32-bit integers) and
    ``decoded``; with ``digests`` their SHA-256 in lower-case hex instead
    (``ids_sha256``, ``decoded_sha256``), without the text column. Null text counts as empty and has no
    tokens. These columns replace input columns of the same names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def make():
        codec = ChunkCodec(shared.value)

        def compute(part: pa.RecordBatch) -> dict[str, object]:
            data, bounds = text_bytes(part.column(part.schema.get_field_index(text)))
            cuts, whole = codec.cuts(data), data.tobytes()
            ends = np.searchsorted(cuts, bounds)
            out = []
            for i in range(part.num_rows):
                a, b = int(bounds[i]), int(bounds[i + 1])
                inside = (cuts[ends[i] : ends[i + 1]] - a).tolist()
                out.append(codec.encode(whole[a:b], [x for x in inside if 0 < x < b - a]))
            n = [len(ids) // 4 for ids, _ in out]
            if digests:
                return {
                    "n_tokens": n,
                    "ids_sha256": [hashlib.sha256(ids).hexdigest() for ids, _ in out],
                    "decoded_sha256": [hashlib.sha256(d.decode(errors="replace").encode()).hexdigest() for _, d in out],
                }
            return {"n_tokens": n, "ids": [ids for ids, _ in out], "decoded": [d.decode(errors="replace") for _, d in out]}

        return compute

    kinds = "ids_sha256 string, decoded_sha256 string" if digests else "ids binary, decoded string"
    return map_texts(docs, text, f"n_tokens long, {kinds}", make, drop=(text,) if digests else ())
