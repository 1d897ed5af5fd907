"""Byte-level BPE encoding and decoding over whole texts.

Texts are cut without a regular expression. Every code point is looked up in a class
array. Each code point then either keeps the state before it or resets it, and such
transitions compose associatively, so one running maximum gives the state (the start of
the present run) at every code point at once. The slices between boundaries are merged
pair by pair; merged slices are cached, since words repeat.

The boundaries are those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import base64
import os
import pickle
from array import array
from functools import cached_property, lru_cache
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_50k.tiktoken"
LETTER, NUMBER, SPACE, OTHER = range(4)
#: Code points with the Unicode property White_Space.
WHITE_SPACE = [
    *range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]
#: Endings that follow an apostrophe as one slice.
ONE_LETTER_ENDINGS = "stmd"
TWO_LETTER_ENDINGS = ["re", "ve", "ll"]
#: Slices kept in a worker's cache; it starts anew beyond that, which changes no result.
CACHED_SLICES = 250_000


def _classes(ranks: dict[bytes, int]) -> np.ndarray:
    """Class of every code point, by the Unicode version of the tokenizer library."""
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    table = np.full(0x110000, OTHER, np.uint8)
    for kind, name in ((LETTER, "L"), (NUMBER, "N")):
        members = tiktoken.Encoding(name, pat_str=rf"\p{{{name}}}", mergeable_ranks=ranks, special_tokens={})
        found = members.decode(members.encode_ordinary(points))
        table[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    table[WHITE_SPACE] = SPACE
    return table


def boundaries(text: str, classes: np.ndarray) -> np.ndarray:
    """Code-point offsets at which the slices of ``text`` start, and its length at the end."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    n = len(points)
    if not n:
        return np.zeros(1, np.int64)
    kind = classes[points]
    at = np.arange(n)
    resets = np.ones(n, bool)
    resets[1:] = kind[1:] != kind[:-1]
    run = np.maximum.accumulate(np.where(resets, at, 0))
    starts = resets.copy()
    blank = kind == SPACE
    # The last white space before something else stands alone or, as a plain blank, joins what follows.
    last_blank = np.flatnonzero(blank[:-1] & ~blank[1:])
    starts[last_blank] = True
    joined = last_blank[points[last_blank] == 0x20] + 1
    starts[joined] = False
    # An apostrophe that begins a slice takes a known ending with it.
    quote = np.flatnonzero((points[:-1] == 0x27) & (kind[1:] == LETTER))
    quote = quote[(run[quote] == quote) & starts[quote]]
    if len(quote):
        one = quote[np.isin(points[quote + 1], [ord(c) for c in ONE_LETTER_ENDINGS])]
        pairs = quote[quote + 2 < n]
        pair = points[pairs + 1].astype(np.uint64) << np.uint64(32) | points[pairs + 2]
        two = pairs[np.isin(pair, np.array([ord(a) << 32 | ord(b) for a, b in TWO_LETTER_ENDINGS], np.uint64))]
        starts[np.concatenate([one, two]) + 1] = False
        after = np.concatenate([one + 2, two + 3])
        starts[after[after < n]] = True
    return np.append(np.flatnonzero(starts), n)


def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks of a ``.tiktoken`` file: a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def ranks_path(folder: str | None = None) -> str:
    """The default rank file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


class _Merged(dict):
    """Ids of slices, as packed 32-bit integers; a missing slice is merged when it is asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.merger = tiktoken.Encoding("slices", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_SLICES:
            self.clear()
        ids = self[piece] = array("i", self.merger.encode_ordinary(piece)).tobytes()
        return ids


class _Spelled(dict):
    """Bytes of slices by their packed ids."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.tokens = {i: token for token, i in ranks.items()}

    def __missing__(self, ids: bytes) -> bytes:
        if len(self) >= CACHED_SLICES:
            self.clear()
        spelled = self[ids] = b"".join([self.tokens[i] for i in array("i", ids)])
        return spelled


class Codec:
    """Encodes texts to token ids and back; ``ranks`` maps token bytes to ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    @cached_property
    def classes(self) -> np.ndarray:
        return _classes(self.ranks)

    @cached_property
    def merged(self) -> _Merged:
        return _Merged(self.ranks)

    @cached_property
    def spelled(self) -> _Spelled:
        return _Spelled(self.ranks)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text, and for each slice of it the number of ids up to its end."""
        cuts = boundaries(text, self.classes).tolist()
        parts = [self.merged[text[a:b]] for a, b in pairwise(cuts)]
        ends = np.cumsum(np.fromiter(map(len, parts), np.int32, len(parts)) // 4, dtype=np.int32)
        return np.frombuffer(b"".join(parts), np.int32), ends

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        """Bytes of a text from what :meth:`encode` returned for it."""
        packed, cuts = ids.astype(np.int32).tobytes(), (4 * ends).tolist()
        return b"".join([self.spelled[packed[a:b]] for a, b in zip([0, *cuts], cuts)])


@lru_cache(maxsize=4)
def _worker_codec(packed: bytes) -> Codec:
    """One codec for a worker process and vocabulary, so that its caches outlive a task."""
    return Codec(pickle.loads(packed))


def _lists(rows: list[np.ndarray]) -> pa.Array:
    """Rows of integers as one Arrow array of lists."""
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*rows, np.zeros(0, np.int32)]), pa.int32()))


def encode(text: Column, ranks: dict[bytes, int]) -> Column:
    """Tokens of a text column: a struct of two integer arrays.

    ``ids`` holds the token ids and ``ends``, for each slice of the text, the number of
    ids up to its end. A null text counts as empty and gives empty arrays.
    """
    packed = pickle.dumps(ranks)

    @F.arrow_udf("ids array<int>, ends array<int>")
    def tokens(texts: pa.Array) -> pa.Array:
        codec = _worker_codec(packed)
        encoded = [codec.encode(t.as_py() or "") for t in texts]
        return pa.StructArray.from_arrays([_lists([e[i] for e in encoded]) for i in (0, 1)], ["ids", "ends"])

    return tokens(text)


def decode(tokens: Column, ranks: dict[bytes, int]) -> Column:
    """Bytes that a column made by :func:`encode` stands for; ids outside the vocabulary raise an error."""
    packed = pickle.dumps(ranks)

    @F.pandas_udf("binary")
    def text_bytes(ids: pd.Series, ends: pd.Series) -> pd.Series:
        codec = _worker_codec(packed)
        return pd.Series([codec.decode(i, e) for i, e in zip(ids, ends)], dtype=object)

    return text_bytes(tokens["ids"], tokens["ends"])


def round_trip(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encodes whole texts, decodes the ids again and digests both, without passing the ids on.

    Returns ``(doc_id, n_tokens, ids_sha256, decoded_sha256)``, one row per input row: the
    digest of the decimal ids joined by blanks, and that of the decoded bytes. A null text
    counts as empty.
    """
    packed = pickle.dumps(ranks)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        codec, rows = _worker_codec(packed), []
        for text in texts:
            ids, ends = codec.encode(text or "")
            written = " ".join(map(str, ids.tolist())).encode()
            rows.append((len(ids), sha256(written).hexdigest(), sha256(codec.decode(ids, ends)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", digests("text").alias("digests")).select("doc_id", "digests.*")
