"""Token counts, phrases and conversation repair against plain versions of the same rules."""

import heapq
import os
import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seriesfeed.llm import conversation_repair as repair
from seriesfeed.llm.bpe import default_folder
from seriesfeed.llm.conversation_repair import Turn, cheapest_edits, repair_conversations
from seriesfeed.llm.phrases import mine_phrases
from seriesfeed.llm.token_counts import count_text_tokens, count_tokens, load_tokenizer, whole_tokens


def test_token_counts_equal_the_library(odd, none):
    file = os.path.join(default_folder(), "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    found = Counter((x.doc_id, x.n_bytes, x.n_tokens) for x in count_tokens(odd, file).collect())
    assert found == Counter((x.doc_id, len((x.text or "").encode()), len(library.encode(x.text or "", add_special_tokens=False))) for x in odd.collect())
    assert count_tokens(none, file).count() == 0


def test_token_counts_of_mixed_characters_and_long_runs():
    file = os.path.join(default_folder(), "byte_bpe_50k.json")
    chosen = random.Random(1)
    signs = ["a", "é", " ", "  ", "\n", "\t", "\0", "\x1c", "\x0b", "\x85", "　", "\xa0", "'s", "'", ".", "1", "中", "<|endoftext|>", "the", " the", "՘", "👍🏽"]
    texts = ["".join(chosen.choices(signs, k=chosen.randint(0, 30))) for _ in range(5000)] + [" " * 10**6 + "x", "a" * 10**6, " \n" * 10**5]
    expected = [len(x) for x in load_tokenizer(file).encode_batch(texts, add_special_tokens=False)]
    assert count_text_tokens(pa.array(texts), load_tokenizer(file), whole_tokens(file)).tolist() == expected


def plain_phrases(rows, least, top):
    """Phrases by counting every run of words in memory."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        lower = "".join(x.lower() if x.isascii() else x for x in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                own.update(zip(*(words[i:] for i in range(size))))
    found = []
    for lang, own in counts.items():
        frequent = {x: a for x, a in own.items() if len(x) > 1 and a >= least}
        inside = {part for x, a in frequent.items() if len(x) == 3 for part in (x[:2], x[1:]) if 100 * a >= 50 * own[part]}
        scored = []
        for x, a in frequent.items():
            if x not in inside:
                score, k = min((10**6 * a * a // (own[x[:k]] * own[x[k:]]), k) for k in range(1, len(x)))
                scored.append((-score, -a, " ".join(x).encode(), own[x[:k]], own[x[k:]]))
        found += [(lang, i + 1, x.decode(), -a, l, r, totals[lang], -score) for i, (score, a, x, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(found)


def test_phrases_equal_plain_counting(spark, odd, none, sf_tiny):
    documents = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    assert sorted(map(tuple, mine_phrases(documents).collect())) == plain_phrases(documents.select("lang", "text").collect(), 10, 2000)
    rows = odd.withColumn("lang", F.when(F.col("doc_id") > 6, "en"))
    assert sorted(map(tuple, mine_phrases(rows, least=2, top=5).collect())) == plain_phrases(rows.select("lang", "text").collect(), 2, 5)
    assert mine_phrases(none).count() == 0


def plain_edits(turns):
    """The cheapest edits by Dijkstra's algorithm; equal costs come out in the order of their letters."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, letters, at, before = heapq.heappop(queue)
        if (at, before) in seen:
            continue
        seen.add((at, before))
        if at == len(turns) and before in ("", "a"):
            return cost, letters
        due = "a" if before == "u" else "u"
        heapq.heappush(queue, (cost + 5, letters + "I", at, due))
        if at < len(turns):
            role, _, fault = turns[at]
            heapq.heappush(queue, (cost + 2, letters + "D", at + 1, before))
            if fault in (None, "truncated"):
                more = 5 if fault else 0
                heapq.heappush(queue, (cost + more + 1, letters + "R", at + 1, due))
                if role[:1] == due or role[:1] == "s" and not before:
                    heapq.heappush(queue, (cost + more, letters + "K", at + 1, role[:1]))


def made_up_turns(chosen, size):
    """Invented turns with random roles and faults."""
    roles, faults = ["system", "user", "user", "assistant", "assistant", " ", ""], [None] * 4 + ["blank", "duplicate", "truncated"]
    return [Turn(chosen.choice(roles), str(i), chosen.choice(faults)) for i in range(size)]


def test_edits_are_the_cheapest_and_first_by_letters():
    chosen = random.Random(5)
    for _ in range(1500):
        turns = made_up_turns(chosen, chosen.randint(0, 14))
        expected = plain_edits(turns)
        assert cheapest_edits(turns, 0, frozenset({0, 3}), True) == expected
        for size in (1, 4):
            repairs, rest = {0: repair.Repair(0, "", repair.hashlib.sha256(), 0)}, turns
            while len(rest) > size:
                repairs, rest = repair.extend(repairs, rest[:size], False), rest[size:]
            (found,) = repair.extend(repairs, rest, True).values()
            assert (found.cost, found.audit) == expected


def test_conversations_of_odd_turns(spark):
    # Invented turns.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 0, "user", "One."), (2, 4, "user", "One."), (2, 5, "assistant", None), (2, None, "tool", "cut off"),
        (None, 3, None, "No role."), (3, 0, "user", "Same."), (3, 0, "user", "Same."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("audit", F.lit("mine"))
    found = {x.conv_id: tuple(x)[1:9] for x in repair_conversations(turns).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", found[1][7]),
        2: (3, 1, 1, 1, 2, 8, "DDDD", repair.hashlib.sha256().hexdigest()),
        3: (0, 0, 1, 0, 1, 4, "DD", repair.hashlib.sha256().hexdigest()),
        None: (0, 0, 0, 0, 0, 2, "D", repair.hashlib.sha256().hexdigest()),
    }
    assert found[1][7] == repair.hashlib.sha256(b"system:Be kind.\nuser:Hello?\nassistant:Hi.").hexdigest()
    assert repair_conversations(turns.where("false")).count() == 0
