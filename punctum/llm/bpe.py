"""Byte-level BPE encoding and decoding in batched merge rounds.

The distinct pieces of many texts are encoded together.  Their symbols lie in one flat array;
each round looks up every adjacent pair by binary search over the sorted pair keys of the
vocabulary, merges the lowest-ranked pair of each piece wherever it occurs, and drops the
pieces that have no pair left.  Decoding gathers the bytes of all ids at once.

The vocabulary is a ``tokenizers`` JSON file with a byte-level BPE model.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from punctum.llm.tables import free_name
from punctum.llm.text import RememberedIds, chunks, distinct, flat_bytes, gather, hash_spans

_LETTER, _NUMBER, _SPACE, _OTHER = 1, 2, 3, 4
#: Endings that are split off after an apostrophe.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
_NO_RANK = np.int32(2**31 - 1)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other."""
    found = np.full(0x110000, _OTHER, np.uint8)
    valid = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, valid):
            found[ord(run[0][0]):ord(run[0][-1]) + 1] = kind
    return found


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairVocabulary:
    """Pieces, merges and special tokens of a vocabulary, as arrays."""

    def __init__(self, source: str):
        file = json.loads(source)
        letters = _byte_letters()
        vocab: dict[str, int] = file["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in file.get("added_tokens", [])}
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        self.pieces = [b""] * self.size
        for piece, i in vocab.items():
            self.pieces[i] = bytes(letters[c] for c in piece)
        for content, i in self.special.items():
            self.pieces[i] = content.encode()
        self.of_byte = np.array([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order.astype(np.int32), merged
        self.piece_sizes = np.array([len(p) for p in self.pieces], np.int64)
        self.piece_starts = np.cumsum(self.piece_sizes) - self.piece_sizes
        self.piece_bytes = np.frombuffer(b"".join(self.pieces), np.uint8)
        numbers = [b"%d," % i for i in range(self.size)]
        self.number_sizes = np.array([len(x) for x in numbers], np.int64)
        self.number_starts = np.cumsum(self.number_sizes) - self.number_sizes
        self.number_bytes = np.frombuffer(b"".join(numbers), np.uint8)
        self.words = RememberedIds(1 << 20)  # each after a blank

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or a value above all ranks."""
        key = left * np.int64(self.size) + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NO_RANK)

    def encode_pieces(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces ``data[start:start + size]``, one after the other, and how many each has."""
        symbols = self.of_byte[gather(data, starts, sizes)]
        piece = np.repeat(np.arange(len(starts), dtype=np.int32), sizes)
        rank = np.full(len(symbols), _NO_RANK)  # of each symbol with the next one
        inner = np.flatnonzero(piece[1:] == piece[:-1])
        rank[inner] = self._look_up(symbols[inner], symbols[inner + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], piece[1:] != piece[:-1]]))
            count = np.diff(np.concatenate([first, [len(symbols)]]))
            lowest = np.minimum.reduceat(rank, first)
            open_ = lowest < _NO_RANK
            if not open_.all():
                going = np.repeat(open_, count)
                done.append((piece[~going], symbols[~going]))
                symbols, piece, rank = symbols[going], piece[going], rank[going]
                lowest, count = lowest[open_], count[open_]
                if not len(symbols):
                    break
            chosen = rank == np.repeat(lowest, count)
            if (chosen[1:] & chosen[:-1]).any():  # as in "aaa": every other one of a run, from the left
                place = np.arange(len(chosen))
                run = np.maximum.accumulate(np.where(chosen, -1, place))
                chosen &= (place - run) % 2 == 1
            at = np.flatnonzero(chosen)
            symbols[at] = self.merged[rank[at]]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            symbols, piece, rank = symbols[kept], piece[kept], rank[kept]
            at -= np.arange(len(at))  # one symbol fewer for each merge before
            changed = np.zeros(len(symbols), bool)  # pairs on either side of a merged symbol
            changed[at] = True
            changed[at[at > 0] - 1] = True
            changed[-1] = False
            stale = np.flatnonzero(changed)
            rank[-1] = _NO_RANK
            same = piece[stale] == piece[stale + 1]
            rank[stale[~same]] = _NO_RANK
            stale = stale[same]
            rank[stale] = self._look_up(symbols[stale], symbols[stale + 1])
        if not done:
            return np.zeros(0, np.int32), np.zeros(len(starts), np.int64)
        piece, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(piece, kind="stable")
        return symbols[order], np.bincount(piece, minlength=len(starts))

    def encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                     hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, each after a blank, and how many each has.  Words met before are looked up."""
        if not len(starts):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)

        def encode(new: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            sizes = (ends - starts)[where[new]]
            after = np.cumsum(sizes + 1)
            spelt = np.full(after[-1], 32, np.uint8)
            letters = np.ones(after[-1], bool)
            letters[after - sizes - 1] = False
            spelt[letters] = gather(data, starts[where[new]], sizes)
            ids, count = self.encode_pieces(spelt, after - sizes - 1, sizes + 1)
            return ids, np.cumsum(count) - count, count

        where, which = distinct(hashes)
        begin, count = self.words.look_up(hashes[where], encode)
        return gather(self.words.ids, begin[which], count[which]).astype(np.int64), count[which]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each text has.

        A special token's string inside a text becomes that token.
        """
        starts, special = self._split(data, offsets)
        if not len(starts):
            return np.zeros(0, np.int64), np.zeros(len(offsets) - 1, np.int64)
        ends = np.concatenate([starts[1:], [len(data)]])
        _, where, which = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        ids, count = self.encode_pieces(data, starts[where], (ends - starts)[where])
        begin = np.cumsum(count) - count
        per, begin = count[which], begin[which]
        if special:  # put after the others, and pointed at
            at = np.array(list(special))
            begin[at] = len(ids) + np.arange(len(at))
            per[at] = 1
            ids = np.concatenate([ids, np.array(list(special.values()), np.int32)])
        first = np.searchsorted(starts, offsets)
        run = np.concatenate([[0], np.cumsum(per)])
        return gather(ids, begin, per), run[first[1:]] - run[first[:-1]]

    def _split(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, dict[int, int]]:
        """Where the pieces of the texts start, and which pieces are special tokens.

        Pieces are runs of letters, of numbers and of other characters, each with one blank
        before it; white space; and the endings after an apostrophe.
        """
        if not len(data):
            return np.zeros(0, np.int64), {}
        whole = data.tobytes()
        found: dict[int, tuple[int, int]] = {}
        for content, i in self.special.items():
            token, at = content.encode(), whole.find(content.encode())
            while at >= 0:
                text = np.searchsorted(offsets, at, side="right")
                if at + len(token) <= offsets[text]:
                    found[at] = (at + len(token), i)
                at = whole.find(token, at + (len(token) if at in found else 1))
        char_at = np.flatnonzero((data & 0xC0) != 0x80)  # the first byte of each character
        points = np.frombuffer(whole.decode("utf-8").encode("utf-32-le"), np.uint32)
        kind = _classes()[points]
        n = len(kind)
        border = np.zeros(n + 1, bool)  # where a text or what follows a special token begins
        edges = [offsets] + [np.array([a, b]) for a, (b, _) in found.items()]
        border[np.searchsorted(char_at, np.concatenate(edges))] = True
        border[n] = True
        begins = border[:n] | np.concatenate([[True], kind[1:] != kind[:-1]])
        space = kind == _SPACE
        # the last white space before other characters is a piece of its own, or a blank joins them
        last = np.flatnonzero(space[:-1] & ~space[1:] & ~border[1:n])
        begins[last] = True
        blank = last[points[last] == 32]
        begins[blank + 1] = False
        # an apostrophe that starts a piece takes a known ending with it
        quote = np.flatnonzero((points == 39) & begins)
        for ending in _ENDINGS:
            stop = quote + len(ending)
            fits = stop < n
            for k, c in enumerate(ending, 1):
                at = np.minimum(quote + k, n - 1)
                fits &= (points[at] == ord(c)) & ~border[at]
            begins[quote[fits] + 1] = False
            after = stop[fits] + 1
            begins[after[after < n]] = True
            quote = quote[~fits]
        starts = char_at[begins]
        special = {}
        if found:
            inside = np.zeros(len(starts), bool)
            for a, (b, _) in found.items():
                inside[np.searchsorted(starts, a) + 1:np.searchsorted(starts, b)] = True
            starts = starts[~inside]
            special = {int(np.searchsorted(starts, a)): i for a, (_, i) in found.items()}
        return starts, special

    def decode(self, ids: np.ndarray, count: np.ndarray) -> list[str]:
        """The text of each run of ``count`` ids; bytes that are no UTF-8 become U+FFFD."""
        whole = gather(self.piece_bytes, self.piece_starts[ids], self.piece_sizes[ids]).tobytes()
        run = np.concatenate([[0], np.cumsum(self.piece_sizes[ids])])
        ends = run[np.cumsum(count)].tolist()
        return [whole[a:b].decode("utf-8", "replace") for a, b in zip([0, *ends[:-1]], ends)]

    def listed(self, ids: np.ndarray, count: np.ndarray) -> list[bytes]:
        """The decimal ids of each run, joined by commas."""
        whole = gather(self.number_bytes, self.number_starts[ids], self.number_sizes[ids]).tobytes()
        run = np.concatenate([[0], np.cumsum(self.number_sizes[ids])])
        ends = run[np.cumsum(count)].tolist()
        return [whole[a:max(a, b - 1)] for a, b in zip([0, *ends[:-1]], ends)]


@lru_cache(maxsize=4)
def _vocabulary(source: str) -> BytePairVocabulary:
    return BytePairVocabulary(source)


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text, to be sent to the tasks; its size doesn't depend on the data."""
    return Path(path).read_text(encoding="utf-8")


def _digests(batches: Iterable[pa.RecordBatch], column: str, source: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    vocabulary = _vocabulary(source)
    for batch in chunks(batches, column):
        ids, count = vocabulary.encode(*flat_bytes(batch.column(column)))
        listed = [hashlib.sha256(x).hexdigest() for x in vocabulary.listed(ids, count)]
        decoded = [hashlib.sha256(x.encode()).hexdigest() for x in vocabulary.decode(ids, count)]
        own = [batch.column(name).cast(schema.field(name).type) for name in schema.names[:-3]]
        yield pa.RecordBatch.from_arrays([*own, pa.array(count), pa.array(listed), pa.array(decoded)], schema=schema)


def _encoded(batches: Iterable[pa.RecordBatch], column: str, source: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    vocabulary = _vocabulary(source)
    for batch in chunks(batches, column):
        ids, count = vocabulary.encode(*flat_bytes(batch.column(column)))
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(count)]), pa.int32()),
                                         pa.array(ids, pa.int32()))
        own = [a.cast(f.type) for a, f in zip(batch.columns, schema)]
        yield pa.RecordBatch.from_arrays([*own, lists.cast(schema.field(-1).type)], schema=schema)


def _decoded(batches: Iterable[pa.RecordBatch], column: str, source: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    vocabulary = _vocabulary(source)
    for batch in batches:
        lists = batch.column(column)
        count = np.array([len(x) if x.is_valid else 0 for x in lists], np.int64)
        ids = np.asarray(lists.flatten().drop_null(), np.int64)
        texts = pa.array(vocabulary.decode(ids, count), mask=np.asarray(lists.is_null()))
        own = [a.cast(f.type) for a, f in zip(batch.columns, schema)]
        yield pa.RecordBatch.from_arrays([*own, texts.cast(schema.field(-1).type)], schema=schema)


def _mapped(df: DataFrame, column: str, run, source: str, kept: list[str], added: list[T.StructField]) -> DataFrame:
    """``run`` over the batches of ``df`` under plain column names, with new columns at the end."""
    plain = df.toDF(*(f"_c{i}" for i in range(len(df.columns))))
    fields = [plain.schema.fields[df.columns.index(c)] for c in kept]
    schema = T.StructType([*fields, *(T.StructField(f"_new_{f.name}", f.dataType) for f in added)])
    arrow, name, sent = to_arrow_schema(schema), f"_c{df.columns.index(column)}", df.sparkSession.sparkContext.broadcast(source)
    out = plain.mapInArrow(lambda batches: run(batches, name, sent.value, arrow), schema)
    return out.toDF(*kept, *(free_name(df, f.name) for f in added))


def encode(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of each whole text.

    ``vocabulary`` is the text of the vocabulary file (:func:`read_vocabulary`).  Null and
    empty texts have no ids.  A column ``ids`` stays, and the new one gets an underscore.
    """
    return _mapped(docs, text, _encoded, vocabulary, docs.columns,
                   [T.StructField("ids", T.ArrayType(T.IntegerType()))])


def decode(rows: DataFrame, vocabulary: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of each list of ids; a null list gives null.

    Special tokens are written out, and bytes that form no character become U+FFFD.
    """
    return _mapped(rows, ids, _decoded, vocabulary, rows.columns, [T.StructField("decoded", T.StringType())])


def encode_digests(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Each document without its text, with the number of its tokens and digests of both directions.

    ``ids_sha256`` is of the decimal ids joined by commas, ``decoded_sha256`` of the text that
    the ids decode to.  Null and empty texts have no tokens.  Ids never leave the task, so
    the result stays small.
    """
    return _mapped(docs, text, _digests, vocabulary, [c for c in docs.columns if c != text],
                   [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
                    T.StructField("decoded_sha256", T.StringType())])
