"""Number of tokens of whole texts by a byte-level vocabulary, mostly without encoding them.

Before a job starts, every string of the vocabulary is encoded once: those that come out as their own
single token are proven whole. In the texts, a word that is such a string counts as one token at
once. Pairs are merged only in what remains, once for each distinct piece of a batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from seriesfeed.llm.words import segment_sums, text_slices

#: How byte-level vocabularies cut a text before they merge.
_PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters whose class no Unicode version has changed; the library itself cuts texts with others.
_SETTLED = re.compile("[\0-ӿ]*")
#: A space after a character that isn't white space: no piece reaches across it.
_BORDER = r"([^\s\x0B\x{85}\pZ]) "
_MARK = "\0 "


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    """The library's tokenizer, read once in each Python process."""
    return Tokenizer.from_file(path)


def whole_tokens(path: str) -> pa.Array:
    """The strings of the vocabulary that by themselves are encoded as their own single token."""
    tokenizer = load_tokenizer(path)
    special = {x.content for x in tokenizer.get_added_tokens_decoder().values()}
    ids = {x: i for x, i in tokenizer.get_vocab().items() if x not in special}
    texts = [tokenizer.decoder.decode([x]) for x in ids]
    found = tokenizer.encode_batch(texts, add_special_tokens=False)
    return pa.array([text for text, i, x in zip(texts, ids.values(), found) if x.ids == [i]], pa.string())


def _cut(tokenizer: Tokenizer, text: str) -> list[str]:
    """The pieces of a text within which pairs may merge."""
    if _SETTLED.fullmatch(text):
        return _PATTERN.findall(text)
    return [text[start:stop] for _, (start, stop) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


def _count_each(strings: pa.Array, whole: pa.Array, count_rest) -> np.ndarray:
    """Tokens of each string; `count_rest` gets the distinct ones that aren't whole tokens."""
    coded = strings.dictionary_encode()
    known = pc.is_in(coded.dictionary, value_set=whole).to_numpy(zero_copy_only=False)
    counts = np.ones(len(known), np.int64)
    counts[~known] = count_rest(coded.dictionary.filter(pa.array(~known)))
    return counts[coded.indices.to_numpy()]


def count_text_tokens(texts: pa.Array, tokenizer: Tokenizer, whole: pa.Array) -> np.ndarray:
    """Tokens of each text; a special token's string in a text is one token."""
    special = [x.content for x in tokenizer.get_added_tokens_decoder().values()]

    def merge(pieces: pa.Array) -> np.ndarray:
        merged = tokenizer.encode(pieces.to_pylist(), is_pretokenized=True, add_special_tokens=False)
        return np.bincount(np.array(merged.word_ids, np.int64), minlength=len(pieces))

    def count_words(words: pa.Array) -> np.ndarray:
        pieces = [_cut(tokenizer, x) for x in words.to_pylist()]
        starts = np.concatenate([[0], np.cumsum([len(x) for x in pieces])]).astype(np.int64)
        return segment_sums(_count_each(pa.array([x for own in pieces for x in own], pa.string()), whole, merge), starts)

    total = np.zeros(len(texts), np.int64)
    owner = np.arange(len(texts))
    if special:
        pattern = "|".join(map(re.escape, special))
        parts = [re.split(pattern, x.as_py()) if hit else None for x, hit in zip(texts, pc.match_substring_regex(texts, pattern).to_pylist())]
        apart = [i for i, x in enumerate(parts) if x]
        if apart:
            plain = np.setdiff1d(owner, apart)
            owner = np.concatenate([plain, np.repeat(apart, [len(parts[i]) for i in apart])])
            texts = pa.concat_arrays([texts.take(pa.array(plain)), pa.array([x for i in apart for x in parts[i]], texts.type)])
            total[apart] = [len(parts[i]) - 1 for i in apart]
    lists = pc.split_pattern(pc.replace_substring_regex(texts, _BORDER, rf"\1{_MARK}"), _MARK)
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())]).astype(np.int64)
    space = np.ones(int(starts[-1]), np.int8)
    space[starts[:-1]] = 0  # each word but a text's first follows a space
    words = pc.binary_join_element_wise(pa.array(["", " "]).take(pa.array(space)), lists.flatten(), "")
    np.add.at(total, owner, segment_sums(_count_each(words, whole, count_words), starts).astype(np.int64))
    return total


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """`doc_id`, `n_bytes` (of the text in UTF-8) and `n_tokens` of every whole text, without added tokens.

    NULL and empty texts have 0 tokens. Repeated rows are counted each. The file must lie at the same
    path on the driver and on every executor; what is sent to them is no larger than its vocabulary."""
    shared = documents.sparkSession.sparkContext.broadcast(whole_tokens(tokenizer_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            sizes = pc.binary_length(texts).cast(pa.int64())
            found = count_text_tokens(texts, load_tokenizer(tokenizer_file), shared.value)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), sizes, pa.array(found)], ["doc_id", "n_bytes", "n_tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
