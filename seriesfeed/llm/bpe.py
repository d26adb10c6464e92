"""Byte-pair encoding and decoding of whole texts with a trained vocabulary.

For tokenizer files whose pre-tokenizer drops white space, so that each word is encoded by itself.
Every distinct word of a batch is merged once: a segment tree over the ranks of its adjacent pairs
holds the leftmost lowest-ranked pair in its root, and one merge updates three leaves and their
ancestors. numpy works on all words of similar length at a time.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from seriesfeed.llm.words import gather_segments, split_words, text_slices

#: No pair here: greater than every rank.
_NONE = np.int64(1 << 62)
#: Symbols that are merged at a time.
_BLOCK = 1 << 20
#: Symbols from which on a word is merged by itself: numpy gains nothing on so few words at a time.
_LONG = 1 << 12
#: Marks a piece that is a special token; byte-level pieces never hold it.
_SPECIAL = "\0"
_PLAIN = re.compile("[!-~¡-¬®-ÿ]+")


class PairMerger:
    """The merge rules of a byte-pair vocabulary."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        self.vocabulary, self.suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.special = {x["content"]: x["id"] for x in settings["added_tokens"]}
        self.special_pattern = re.compile("|".join(["(?!)", *map(re.escape, self.special)]))
        cut = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pattern = regex.compile(f"{cut}| ")
        to_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {i: to_bytes.pre_tokenize_str(chr(i))[0][0] for i in range(33, 256)}
        self.joins_with_space = settings["decoder"] is None
        ids, self.width = self.vocabulary, max(self.vocabulary.values()) + 1
        pairs = np.array([(ids[a] * self.width + ids[b], ids[a + b]) for a, b in model["merges"]], np.int64).reshape(-1, 2)
        order = np.argsort(pairs[:, 0])
        self.keys, self.ranks, self.merged = pairs[order, 0], order, pairs[:, 1]
        self.pairs = dict(zip(self.keys.tolist(), zip(self.ranks.tolist(), self.merged[self.ranks].tolist())))
        letters = [x for x in ids if len(x) == 1]
        self.inner, self.last = np.full((2, max(map(ord, letters)) + 1), -1, np.int64)
        for letter in letters:
            self.inner[ord(letter)], self.last[ord(letter)] = ids[letter], ids[letter + self.suffix]
        self.tokens = np.full(max(self.width, *(x + 1 for x in self.special.values())) if self.special else self.width, None, object)
        for token, place in {**ids, **self.special}.items():
            self.tokens[place] = token
        self.tokens = pa.array(self.tokens, pa.string())

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols; -1 stands for no symbol."""
        key = left * self.width + right
        place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[place] == key) & (left >= 0) & (right >= 0), self.ranks[place], _NONE)

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merge the symbols in each row, padded with -1 to a power of two, until no pair has a rank."""
        rows, width = symbols.shape
        symbols = np.concatenate([symbols, np.full((rows, 1), -1)], axis=1)  # a column for "no neighbour"
        after = np.tile(np.arange(1, width + 2), (rows, 1))
        before = np.tile(np.arange(-1, width), (rows, 1))
        levels = width.bit_length() - 1
        tree = np.full((rows, 2 * width), _NONE)
        first = self.rank(symbols[:, :width], symbols[:, 1:])
        tree[:, width:] = np.where(first < _NONE, first * width + np.arange(width), _NONE)
        for level in range(levels - 1, -1, -1):
            below = tree[:, 2 << level : 4 << level]
            tree[:, 1 << level : 2 << level] = np.minimum(below[:, ::2], below[:, 1::2])
        row = np.flatnonzero(tree[:, 1] < _NONE)
        while len(row):
            rank, at = np.divmod(tree[row, 1], width)
            gone = after[row, at]
            following = after[row, gone]
            symbols[row, at], symbols[row, gone] = self.merged[rank], -1
            after[row, at] = following
            before[row, np.minimum(following, width)] = at
            ahead = before[row, at]
            left = np.where(ahead < 0, width, ahead)
            new = self.rank(np.stack([symbols[row, left], symbols[row, at]]), np.stack([symbols[row, at], symbols[row, np.minimum(following, width)]]))
            node = np.stack([np.where(ahead < 0, gone, ahead), at, gone])
            value = np.stack([np.where(ahead < 0, _NONE, new[0]), new[1], np.full(len(row), _NONE)])
            tree[row, node + width] = np.where(value < _NONE, value * width + node, _NONE)
            node += width
            for _ in range(levels):
                node >>= 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
            row = row[tree[row, 1] < _NONE]
        return symbols[:, :width]

    def merge_long(self, symbols: list[int]) -> list[int]:
        """Merge the symbols of one long word: as `merge`, but one step of Python for each change of the tree."""
        count, width = len(symbols), 1 << (len(symbols) - 1).bit_length()
        none = int(_NONE)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        first = self.rank(np.array(symbols[:-1]), np.array(symbols[1:]))
        levels = [np.full(width, _NONE)]
        levels[0][: count - 1] = np.where(first < _NONE, first * width + np.arange(count - 1), _NONE)
        while len(levels[-1]) > 1:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        tree = [none, *np.concatenate(levels[::-1]).tolist()]

        def place(node: int) -> None:
            """The rank of the pair that begins at a symbol, and all minima that it changes."""
            behind = after[node] if symbols[node] >= 0 else count
            pair = self.pairs.get(symbols[node] * self.width + symbols[behind]) if behind < count else None
            value, at = none if pair is None else pair[0] * width + node, node + width
            while at and tree[at] != value:
                tree[at] = value
                value, at = min(value, tree[at ^ 1]), at >> 1

        while tree[1] < none:
            at = tree[1] % width
            gone = after[at]
            symbols[at] = self.pairs[symbols[at] * self.width + symbols[gone]][1]
            symbols[gone], after[at] = -1, after[gone]
            if after[at] < count:
                before[after[at]] = at
            place(gone)
            place(at)
            if before[at] >= 0:
                place(before[at])
        return [x for x in symbols if x >= 0]

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of byte-level pieces, one piece after another, and where each begins."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        codes = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        starts = np.concatenate([[0], np.cumsum(lengths)])
        symbols = self.inner[codes]
        symbols[starts[1:] - 1] = self.last[codes[starts[1:] - 1]]
        widths = 1 << np.ceil(np.log2(np.maximum(2, lengths))).astype(np.int64)
        found, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for width in np.unique(widths):
            members = np.flatnonzero(widths == width)
            if width > _LONG:
                for piece in members:
                    found.append(np.array(self.merge_long(symbols[starts[piece] : starts[piece + 1]].tolist()), np.int64))
                    owners.append(np.full(len(found[-1]), piece))
                continue
            for part in np.array_split(members, -(-len(members) * width // _BLOCK)):
                place = np.arange(width)
                inside = place < lengths[part][:, None]
                block = np.full((len(part), width), -1)
                block[inside] = symbols[(starts[part][:, None] + place)[inside]]
                merged = self.merge(block)
                kept = merged >= 0
                found.append(merged[kept])
                owners.append(np.repeat(part, kept.sum(axis=1)))
        owner = np.concatenate(owners)
        return np.concatenate(found)[np.argsort(owner, kind="stable")], np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(pieces)))])

    def split(self, text: str) -> list[str]:
        """The library's own byte-level pieces of a text, special tokens marked."""
        found, start = [], 0
        for match in [*self.special_pattern.finditer(text), None]:
            part = self.library.normalizer.normalize_str(text[start : match.start() if match else None])
            found += [x for x, _ in self.library.pre_tokenizer.pre_tokenize_str(part)]
            if match:
                found.append(_SPECIAL + match[0])
                start = match.end()
        return found

    def pieces(self, words: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Byte-level pieces of words without ASCII white space, dictionary-encoded, and the word of each.

        Words of printable Latin-1 characters are cut at once by the file's own pattern: nothing
        else in the normalizer than lower case changes them. The library cuts the others."""
        apart = [i for i, x in enumerate(words) if not x or not _PLAIN.fullmatch(x) or "<" in x and self.special_pattern.search(x)]
        plain = words
        if apart:
            plain = words.copy()
            for i in apart:
                plain[i] = "."
        coded = pa.array(self.pattern.findall(" ".join(plain).lower()), pa.string()).dictionary_encode()
        index, distinct = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        space = distinct.index(" ") if " " in distinct else -1
        owner = np.cumsum(index == space)
        real = index != space
        if apart:
            real &= ~np.isin(owner, apart)
        distinct = "\n".join(distinct).translate(self.letters).split("\n")
        own = [self.split(words[i]) for i in apart]
        more = pa.array([x for found in own for x in found], pa.string()).dictionary_encode()
        index = np.concatenate([index[real], more.indices.to_numpy() + len(distinct)])
        owner = np.concatenate([owner[real], np.repeat(np.array(apart, np.int64), [len(x) for x in own])])
        return pa.DictionaryArray.from_arrays(index, pa.array(distinct + more.dictionary.to_pylist(), pa.string())), owner

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word, one word after another, and where each word's begin."""
        coded, owner = self.pieces(words)
        distinct = coded.dictionary.to_pylist()
        ids, starts = self.encode_pieces(["!" if x[0] == _SPECIAL else x for x in distinct])
        for i, piece in enumerate(distinct):
            if piece[0] == _SPECIAL:
                ids[starts[i]] = self.special[piece[1:]]
        order = np.argsort(owner, kind="stable")
        ids, sizes = gather_segments(ids, starts, coded.indices.to_numpy()[order])
        totals = np.bincount(owner[order], sizes, len(words)).astype(np.int64)
        return ids, np.concatenate([[0], np.cumsum(totals)])


@lru_cache(maxsize=4)
def pair_merger(path: str) -> PairMerger:
    """The rules of a tokenizer file, read once in each Python process."""
    return PairMerger(path)


def default_folder() -> str:
    """The folder of tokenizer files that the environment variable TOKENIZER_DIR names."""
    return os.environ["TOKENIZER_DIR"]


def encode_texts(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """`doc_id` and `ids`, the token ids of every whole text without truncation or padding.

    NULL and empty texts have no ids. A special token's string in a text becomes that token. The file
    must lie at the same path on every executor. Repeated rows are encoded each."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            words = split_words(texts)
            ids, starts = pair_merger(tokenizer_file).encode_words(words.distinct.to_pylist()) if len(words.index) else (np.zeros(0), np.zeros(len(words.distinct) + 1, np.int64))
            found, sizes = gather_segments(ids.astype(np.int32), starts, words.index)
            ends = np.concatenate([[0], np.cumsum(sizes)])[words.starts]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found))], ["doc_id", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """`doc_id`, `ids` and `decoded`, the text of the ids with special tokens; NULL and no ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = pair_merger(tokenizer_file)
        for rows in batches:
            lists = rows.column("ids")
            if merger.joins_with_space:
                sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
                ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
                texts = pc.binary_join(pa.ListArray.from_arrays(ends, merger.tokens.take(lists.flatten())), " ")
            else:
                texts = pa.array(merger.library.decode_batch([x or [] for x in lists.to_pylist()], skip_special_tokens=False), pa.string())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), lists, texts], ["doc_id", "ids", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids array<int>, decoded string")
