"""Byte-level BPE over Arrow batches, with the ``tiktoken`` and ``tokenizers`` libraries and a rank file.

A rank file lists each token's bytes with its rank, which is its id.  ``tiktoken`` gives
the ids in about a quarter of the time; ``tokenizers`` also tells which characters each
token covers.  The latter works on characters, so every byte is written as one printable
character.
"""

from __future__ import annotations

import base64
import re
from functools import cached_property, lru_cache

import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from storepulse.llm.batches import map_rows

# Pieces of a text that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# ``tiktoken`` stops with an error at about a million white space characters in a row.
LONGEST_GAP = 500_000


def byte_characters() -> dict[int, str]:
    """The usual printable character for each byte: itself if visible, else one from U+0100 on."""
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def read_ranks(path: str) -> bytes:
    """The content of a rank file on the driver's machine, to be sent to the tasks (about a megabyte)."""
    with open(path, "rb") as f:
        return f.read()


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines()) if a}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The same coder with offsets, built when first needed."""
        ranks, to_char = self.ranks, byte_characters()
        spell = {token: "".join(map(to_char.__getitem__, token)) for token in ranks}
        merges = []
        for token in sorted(ranks, key=ranks.__getitem__):
            parts = [(token[:i], token[i:]) for i in range(1, len(token))]
            parts = [p for p in parts if p[0] in ranks and p[1] in ranks]
            merges += [(spell[a], spell[b]) for a, b in sorted(parts, key=lambda p: (ranks[p[0]], ranks[p[1]]))]
        tokenizer = Tokenizer(models.BPE(vocab={spell[t]: r for t, r in ranks.items()}, merges=merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        return tokenizer

    def encode(self, text: str | None) -> list[int]:
        text = text or ""
        if len(text) > LONGEST_GAP and max(map(len, re.findall(r"\s+", text)), default=0) > LONGEST_GAP:
            return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return self.encoding.encode_ordinary(text)

    def encode_with_offsets(self, text: str | None) -> tuple[list[int], list[tuple[int, int]]]:
        """Ids and, for each, the characters of the text that it covers, in whole or in part."""
        done = self.tokenizer.encode(text or "", add_special_tokens=False)
        return done.ids, done.offsets

    def decode_bytes(self, ids: list[int]) -> bytes:
        return self.encoding.decode_bytes(ids)

    def decode(self, ids: list[int]) -> str:
        """Text of the ids; bytes of a character that the ids hold only in part become U+FFFD."""
        return self.decode_bytes(ids).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def load(rank_file: bytes) -> ByteBpe:
    """The coder of a rank file, built once in each Python worker."""
    return ByteBpe(rank_file)


def encode_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Token ids with character offsets for each row of ``docs`` (doc_id, text); null is an empty text."""
    def make():
        coder = load(rank_file)

        def encode(doc_id, text):
            ids, offsets = coder.encode_with_offsets(text)
            yield doc_id, ids, [a for a, _ in offsets], [b for _, b in offsets]
        return encode

    return map_rows(docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text"), make,
                    "doc_id long, ids array<int>, starts array<int>, ends array<int>", rows_per_batch=200)


def decode_documents(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """Texts for rows of (doc_id, ids); null ids are an empty text."""
    def make():
        coder = load(rank_file)
        return lambda doc_id, ids: [(doc_id, coder.decode(ids or []))]

    return map_rows(encoded.select("doc_id", "ids"), make, "doc_id long, text string", rows_per_batch=200)


def digest_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Encode each text, decode the ids again and keep only digests of both.

    Returns doc_id, n_tokens, ids_sha256 (ids as little-endian unsigned 32-bit
    integers) and decoded_sha256, so a corpus can be compared without moving ids.
    """
    def make():
        import hashlib

        import numpy as np

        coder = load(rank_file)

        def digest(doc_id, text):
            ids = coder.encode(text)
            yield (doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                   hashlib.sha256(coder.decode_bytes(ids)).hexdigest())
        return digest

    return map_rows(docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text"), make,
                    "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_checked(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Token ids for each row of ``docs`` (doc_id, text), with their number and whether they decode to the text."""
    def make():
        coder = load(rank_file)

        def encode(doc_id, text):
            ids = coder.encode(text)
            yield doc_id, len(ids), ids, coder.decode_bytes(ids) == (text or "").encode("utf-8")
        return encode

    return map_rows(docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text"), make,
                    "doc_id long, n_tokens long, ids array<int>, exact boolean", rows_per_batch=200)
