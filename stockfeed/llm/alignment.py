"""How the tokens of two tokenizers line up in every text, and how often each pair of them does.

Both tokenizers split the same bytes. Where a token of one and a token of the other end together, the
two are linked. The shorter of them is then the end of the longer one, so the pairs that can ever be
linked follow from the two vocabularies alone, however large the corpus is. A minimal perfect hash
numbers these pairs; each task counts its links in a dense vector under those numbers, the vectors are
summed as a tree, and a second pass over the tokens looks the counts up.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockfeed.llm.words import mix
from stockfeed.session import cut_lineage

# How byte-level vocabularies of this kind split a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The faster library can't split longer runs of white space.
LONG_SPACE = re.compile(r"\s{20000}")
SLICE_TOKENS = 1 << 18
# The ids of each text are kept as bytes, which takes half the memory and none of the conversions of a list.
TOKENS = "id long, a binary, b binary"


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    Tokens a come from a byte-level vocabulary (a ``tokenizers`` file) for a space and the text, tokens b
    from a SentencePiece model for the text, which puts the space in front itself. Places where tokens of
    both end cut them into groups; tokens that end together are linked. A pair's count is the number
    of its links in all rows. ``n_best`` is how many links have the highest count of any with their b,
    ``count_sum`` the sum of the links' counts. The digest is of the ids of all groups, as in ``1,2|3;4|5,6``.

    A null or empty text, and one whose tokens don't spell it (the model changes some characters), has no
    tokens: its numbers are 0 and its digest is empty. Rows that repeat an id or have none are aligned like
    all others. Other columns are not read. Both files are sent to the executors.
    """
    spark = docs.sparkSession
    for path in (byte_vocabulary, piece_model):
        spark.sparkContext.addFile(path)
    names = tuple(os.path.basename(path) for path in (byte_vocabulary, piece_model))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    tokens = cut_lineage(rows.mapInArrow(functools.partial(_tokenize, names=names), TOKENS), "tokens")

    a, b = ByteTokenizer(byte_vocabulary).spelled, PieceTokenizer(piece_model).spelled
    pairs = PerfectHash(possible_pairs(a, b))
    sizes = tuple(np.array([len(x) for x in spelled]) for spelled in (a, b))
    shared = spark.sparkContext.broadcast((pairs, *sizes))
    vectors = tokens.select("a", "b").mapInArrow(functools.partial(_count_links, shared=shared), "counts binary")
    counts = vectors.rdd.map(lambda row: np.frombuffer(row.counts, np.int64)).treeAggregate(
        np.zeros(len(pairs.keys), np.int64), np.add, np.add)
    counted = spark.sparkContext.broadcast((counts, highest_counts(pairs.keys, counts, len(b))))
    schema = "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return tokens.mapInArrow(functools.partial(_look_up, shared=shared, counted=counted), schema).withColumnRenamed("id", id_col)


class ByteTokenizer:
    """Splits text with a byte-level vocabulary; ``spelled`` has the bytes of every token."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        # printable bytes stand for themselves, the others for the characters from 256 on
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(x): x for x in plain}
        letters |= {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in set(plain))}
        self.spelled = [b""] * (max(vocabulary.values()) + 1)
        ranks = {}
        for entry, number in vocabulary.items():
            if all(c in letters for c in entry):
                ranks[bytes(letters[c] for c in entry)] = number
        specials = {x for x in vocabulary if x.startswith("<|") and x.endswith("|>")}
        for entry in specials:
            ranks.pop(entry.encode(), None)
        for spelled, number in ranks.items():
            self.spelled[number] = spelled
        self.fast = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.path = path

    @functools.cached_property
    def whole(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> list[int]:
        if LONG_SPACE.search(text):
            return self.whole.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class PieceTokenizer:
    """Splits text with a SentencePiece model; ``spelled`` has the bytes of every piece."""

    def __init__(self, path: str) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.spelled = [
            bytes([int(piece[3:-1], 16)]) if self.library.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]

    def encode(self, text: str) -> list[int]:
        return self.library.encode(text)


@functools.lru_cache(maxsize=2)
def _tokenizers(byte_vocabulary: str, piece_model: str) -> tuple[ByteTokenizer, PieceTokenizer]:
    return ByteTokenizer(byte_vocabulary), PieceTokenizer(piece_model)


def _tokenize(batches: Iterable[pa.RecordBatch], names: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    a, b = _tokenizers(*map(SparkFiles.get, names))
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            found = []
            for text in part.column("text").to_pylist():
                ids = (a.encode(" " + text), b.encode(text)) if text else ([], [])
                wanted = b" " + (text or "").encode()
                spelt = all(b"".join(map(t.spelled.__getitem__, x)) == wanted for t, x in zip((a, b), ids))
                found.append([np.array(x if spelt else [], _id_type(len(t.spelled))).tobytes() for t, x in zip((a, b), ids)])
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *(pa.array([x[k] for x in found], pa.binary()) for k in range(2))], ["id", "a", "b"])


def _id_type(vocabulary: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def possible_pairs(a: Sequence[bytes], b: Sequence[bytes]) -> np.ndarray:
    """All pairs of which one token is the end of the other, as numbers with the id of a in the upper 32 bits.

    A token has no more ends than bytes, which bounds the pairs by the bytes of both vocabularies.
    """
    ids = defaultdict(list), defaultdict(list)
    for table, tokens in zip(ids, (a, b)):
        for i, spelled in enumerate(tokens):
            if spelled:
                table[spelled].append(i)
    pairs = {(x, y) for end in ids[0] for k in range(len(end)) for y in ids[1].get(end[k:], ()) for x in ids[0][end]}
    pairs |= {(x, y) for end in ids[1] for k in range(len(end)) for x in ids[0].get(end[k:], ()) for y in ids[1][end]}
    return np.array([x << 32 | y for x, y in sorted(pairs)], np.int64)


class PerfectHash:
    """Numbers each of some different keys from 0 without a gap, and tells keys that it doesn't know.

    Keys take a random place in a row of bits. Those alone in their place keep it; the others try again
    in the next, shorter row. A key's number is the rank of its bit, and the key kept there proves it.
    """

    def __init__(self, keys: np.ndarray, room: float = 2.0) -> None:
        self.rows: list[np.ndarray] = []
        numbered, left = [], keys
        while len(left):
            size = int(room * len(left)) + 1
            place = self._places(left, len(self.rows), size)
            alone = np.bincount(place, minlength=size) == 1
            mine = alone[place]
            rank = np.cumsum(alone) - 1 + sum(map(len, numbered))
            self.rows.append(np.where(alone, rank, -1).astype(np.int32))
            numbered.append(left[mine][np.argsort(place[mine])])
            left = left[~mine]
        self.keys = np.concatenate(numbered) if numbered else keys

    @staticmethod
    def _places(keys: np.ndarray, row: int, size: int) -> np.ndarray:
        return (mix(keys.astype(np.uint64) + np.uint64((row + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1 for one that is not among those hashed."""
        found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for k, row in enumerate(self.rows):
            found[left] = row[self._places(keys[left], k, len(row))]
            left = left[found[left] < 0]
        if len(self.keys):
            found[self.keys[found] != keys] = -1
        return found


def highest_counts(keys: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """For each id of b, the highest count of its pairs."""
    best = np.zeros(size, np.int64)
    np.maximum.at(best, keys & 0xFFFFFFFF, counts)
    return best


class Links:
    """Where the tokens of some texts end together; each text has tokens of both kinds or none."""

    def __init__(self, a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> None:
        a_ends, b_ends = np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b])
        end = np.zeros(int(a_ends[-1]) + 1 if len(a) else 1, bool)
        end[b_ends] = True
        self.in_a = end[a_ends]
        end[:] = False
        end[a_ends] = True
        self.in_b = end[b_ends]
        self.a, self.b = np.flatnonzero(self.in_a), np.flatnonzero(self.in_b)
        self.keys = a[self.a].astype(np.int64) << 32 | b[self.b]


def _slices(batches: Iterable[pa.RecordBatch], a_size: int, b_size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows with about SLICE_TOKENS tokens a together, and the tokens of each kind with the number of each text."""
    kinds = [("a", _id_type(a_size)), ("b", _id_type(b_size))]
    for batch in batches:
        group = np.cumsum(pc.binary_length(batch.column("a")).to_numpy()) // (SLICE_TOKENS * kinds[0][1].itemsize)
        cuts = np.flatnonzero(group[1:] != group[:-1]) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            part = batch.slice(start, end - start)
            found = []
            for name, kind in kinds:
                texts = part.column(name).to_pylist()
                found += [np.frombuffer(b"".join(texts), kind), np.array([len(x) // kind.itemsize for x in texts], np.int64)]
            yield part, *found


def _count_links(batches: Iterable[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    pairs, a_sizes, b_sizes = shared.value
    counts = np.zeros(len(pairs.keys), np.int64)
    for _, a, _, b, _ in _slices(batches, len(a_sizes), len(b_sizes)):
        counts += np.bincount(_known(pairs, Links(a, b, a_sizes, b_sizes).keys), minlength=len(counts))
    yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()], pa.binary())], ["counts"])


def _known(pairs: PerfectHash, keys: np.ndarray) -> np.ndarray:
    numbers = pairs.numbers(keys)
    if (numbers < 0).any():
        raise ValueError("tokens end together though neither is the end of the other")
    return numbers


def _look_up(batches: Iterable[pa.RecordBatch], shared: Broadcast, counted: Broadcast) -> Iterator[pa.RecordBatch]:
    pairs, a_sizes, b_sizes = shared.value
    counts, best = counted.value
    digits = [_decimals(len(sizes), marks) for sizes, marks in ((a_sizes, ",|"), (b_sizes, ",;"))]
    for part, a, a_count, b, b_count in _slices(batches, len(a_sizes), len(b_sizes)):
        links = Links(a, b, a_sizes, b_sizes)
        count = counts[_known(pairs, links.keys)]
        ends = np.searchsorted(links.a, np.cumsum(a_count))
        sums = [np.diff(np.r_[0, np.cumsum(x)][np.r_[0, ends]]) for x in (np.ones_like(count), count == best[b[links.b]], count)]
        yield pa.RecordBatch.from_arrays(
            [
                part.column("id"),
                *(pa.array(x.astype(np.int64)) for x in (a_count, b_count, sums[0], sums[0], sums[1], sums[2])),
                pa.array(_digests(a, b, links, digits, np.cumsum(a_count + b_count)), pa.string()),
            ],
            ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
        )


def _decimals(size: int, marks: str) -> np.ndarray:
    """Each id in decimal digits with either mark behind it, padded with zero bytes."""
    return np.array([[f"{i}{mark}".encode() for i in range(size)] for mark in marks], f"S{len(str(size)) + 1}")


def _digests(a: np.ndarray, b: np.ndarray, links: Links, digits: list[np.ndarray], ends: np.ndarray) -> list[str]:
    """SHA-256 of each text's groups; ``ends`` is where the tokens of each text end."""
    width = max(d.dtype.itemsize for d in digits)
    out = np.zeros(len(a) + len(b), f"S{width}")
    a_group, b_group = np.cumsum(links.in_a) - links.in_a, np.cumsum(links.in_b) - links.in_b
    # a token stands behind all tokens of its kind before it, and behind the other kind's up to its group
    out[np.arange(len(a)) + np.r_[0, links.b + 1][a_group]] = digits[0][links.in_a.astype(np.int8), a]
    out[np.arange(len(b)) + np.r_[links.a + 1, 0][b_group]] = digits[1][links.in_b.astype(np.int8), b]
    texts = (out[s:e].tobytes().translate(None, b"\0")[:-1] for s, e in zip([0, *ends.tolist()], ends.tolist()))
    return [hashlib.sha256(text).hexdigest() if text else "" for text in texts]
