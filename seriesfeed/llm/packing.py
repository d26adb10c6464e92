"""Packing of tokenized documents into training sequences of equal attention cost.

The cost of a piece of n tokens is estimated as n plus a share of n squared. Each task packs the
documents that it reads: no shuffle, and no group to gather.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from seriesfeed.llm.words import gather_segments, text_slices

#: Appended to each document's ids.
END_OF_DOCUMENT = 1
#: Sequences that are filled at a time; bounds the tokens that a task holds.
SEQUENCES_AT_ONCE = 256

_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space that isn't one space or line break between two words.
#: A run of white space that is too long for tiktoken's pattern.
_LONG_BLANK = regex.compile(r"\s{1000}")
_LOOSE = r"^[\s\x0B\x{85}\pZ]|[\s\x0B\x{85}\pZ]$|[\s\x0B\x{85}\pZ]{2}"


def _byte_letters() -> dict[str, int]:
    """The visible character that stands for each byte in a byte-level vocabulary: itself, or the next one from 256 on."""
    visible = [x for x in range(256) if 33 <= x <= 126 or 161 <= x <= 255 and x != 173]
    hidden = [x for x in range(256) if x not in visible]
    return {chr(x): x for x in visible} | {chr(256 + i): x for i, x in enumerate(hidden)}


class ByteLevelEncoder:
    """The ids of whole texts by a byte-level vocabulary; each distinct word of a batch is encoded once."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        letters = _byte_letters()
        special = {x["content"]: x["id"] for x in settings["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in settings["model"]["vocab"].items() if token not in special}
        self.library = Tokenizer.from_file(path)
        self.encoding = tiktoken.Encoding("byte_level", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.lengths = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, i in [*ranks.items(), *((k.encode(), v) for k, v in special.items())]:
            self.lengths[i] = len(token)

    def encode(self, text: str) -> np.ndarray:
        """Ids of one text; a special token's string becomes that token."""
        if _LONG_BLANK.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype(np.uint32)

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that each follow a space, one word after another, and where each word's begin."""
        ids = self.encode("".join(f" {x}" for x in words.to_pylist()))
        begins = np.cumsum(self.lengths[ids]) - self.lengths[ids]
        sizes = pc.binary_length(words).to_numpy().astype(np.int64) + 1
        return ids, np.searchsorted(begins, np.concatenate([[0], np.cumsum(sizes)]))

    def encode_texts(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text."""
        loose = pc.or_(pc.match_substring_regex(texts, _LOOSE), pc.equal(texts, "")).to_numpy(zero_copy_only=False)
        found: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(texts)
        for i in np.flatnonzero(loose):
            found[i] = self.encode(texts[i].as_py())
        plain = np.flatnonzero(~loose)
        if len(plain):
            lists = pc.split_pattern(texts.take(pa.array(plain)), " ")
            coded = lists.flatten().dictionary_encode()
            starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())]).astype(np.int64)
            index = coded.indices.to_numpy()
            ids, begins = self.encode_words(coded.dictionary)
            ids, sizes = gather_segments(ids, begins, index)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            first = {x: self.encode(coded.dictionary[x].as_py()) for x in set(index[starts[:-1]].tolist())}
            for i, start, stop in zip(plain, starts, starts[1:]):
                found[i] = np.concatenate([first[index[start]], ids[ends[start + 1] : ends[stop]]])
        return found


@lru_cache(maxsize=4)
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    """The vocabulary of a tokenizer file, read once in each Python process."""
    return ByteLevelEncoder(path)


def balance(lengths: list[int], room: np.ndarray, quadratic: float = 1 / 6144) -> tuple[list[tuple[int, int, int, int, int]], list[tuple[int, int]]]:
    """Assign documents, longest first, to the cheapest sequence that has room for them.

    `room` is each sequence's capacity. A document that fits nowhere is cut: the sequence with the
    most room takes what it can. Returns (document, start, length, sequence, offset) of each piece, and
    (document, start) of what found no room. Equal documents keep their order; of equally cheap
    sequences, the first is taken."""
    size, left, cost = room.copy(), room.copy(), np.zeros(len(room))
    pieces, over = [], []
    for doc in np.argsort(-np.array(lengths, np.int64), kind="stable").tolist():
        start, stop = 0, lengths[doc]
        while start < stop:
            fits = left >= stop - start
            place = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(left.argmax())
            taken = min(stop - start, int(left[place]))
            if not taken:
                over.append((doc, start))
                break
            pieces.append((doc, start, taken, place, int(size[place] - left[place])))
            left[place] -= taken
            cost[place] += taken + quadratic * taken * taken
            start += taken
    return pieces, over


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Pack all documents into sequences of at most `capacity` tokens, a power of two, without padding.

    One row for each piece: `doc_id`, `start` (the document's ids before it), `length`, `ids`
    (little-endian unsigned 32-bit numbers), `doc_tokens`, `sequence_id` and `offset`. Documents are
    cut only to fill sequences. All sequences are full but for a task's last ones, whose lengths are
    powers of two. A NULL or empty text is one end-of-document token. Repeated rows are packed each.
    The file must lie at the same path on every executor."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer_file)
        number = TaskContext.get().partitionId() << 32
        held: list[tuple[object, int, int, np.ndarray]] = []  # id, start, tokens of the document, ids from start on
        total = 0

        def fill(room: np.ndarray) -> pa.RecordBatch:
            nonlocal held, total, number
            pieces, over = balance([len(x[3]) for x in held], room)
            columns = list(zip(*[
                (held[doc][0], held[doc][1] + start, length, held[doc][3][start : start + length].tobytes(), held[doc][2], number + place, offset)
                for doc, start, length, place, offset in pieces
            ]))
            number += len(room)
            held = [(held[doc][0], held[doc][1] + start, held[doc][2], held[doc][3][start:]) for doc, start in over]
            total = sum(len(x[3]) for x in held)
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], names)

        for rows, texts in text_slices(batches):
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            kinds = [rows.column("doc_id").type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for doc, ids in zip(rows.column("doc_id").to_pylist(), encoder.encode_texts(texts)):
                ids = np.append(ids, np.uint32(END_OF_DOCUMENT)).astype("<u4")
                held.append((doc, 0, len(ids), ids))
                total += len(ids)
                if total >= SEQUENCES_AT_ONCE * capacity:
                    yield fill(np.full(total // capacity, capacity))
        if total:
            parts = [capacity] * (total // capacity) + [1 << i for i in range(capacity.bit_length() - 1, -1, -1) if total % capacity >> i & 1]
            yield fill(np.array(parts))

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return documents.select("doc_id", "text").mapInArrow(pack, schema)
