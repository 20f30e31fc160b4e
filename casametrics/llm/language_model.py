"""Scores texts with a byte-context trie by prediction by partial matching.

A text is its words, each followed by a space, and an end mark. The first three
bytes of a word are predicted from the end of the word before it too, the others
from their own word, so all but three bytes of a word cost the same wherever it
stands and are scored once. Each byte is looked up in its longest known context (up to
``ORDER`` bytes). If it never followed there, the model pays the escape estimate
of that context and tries the next shorter one, where the bytes already ruled out
are excluded. Escapes are estimated from the bytes seen once in a context, and
shorter contexts count in how many longer ones a byte was new.

The model has no bound. Up to ``TRIE_ENTRIES`` longest contexts with their symbols go
to every task as a trie. Of a larger model, Spark estimates the same values as a table;
the most frequent entries go to every task, all others are looked up by a join. So it
is with words, of which the most frequent ``FREQUENT_WORDS`` go to every task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casametrics.llm.words import Words, split_words, text_slices, word_hashes
from casametrics.session import materialize

ORDER = 5
CONTEXT = 1 << 52
TAIL = 4
TRIE_ENTRIES = 1 << 22
FREQUENT_WORDS = 1 << 18
COUNTED_AT_ONCE = 1 << 18
END = b"\n"


def _heads(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per word and end mark, its text and eight packed bytes: the end of the word before, a space, its first three."""
    counts = np.diff(words.first)
    text = np.repeat(np.arange(len(counts)), counts)
    data = np.append(words.data, np.uint8(32))
    own = data[words.starts].astype(np.uint64)
    for k in (1, 2):
        byte = np.where(words.starts + k < words.ends, data[np.minimum(words.starts + k, len(data) - 1)], 32)
        own = own << np.uint64(8) | byte.astype(np.uint64)
    mark = np.full(len(counts), END[0] << 16 | 32 << 8 | 32, np.uint64)
    before = np.arange(len(text)) - 1
    before[words.first[:-1][counts > 0]] = -1
    before = np.concatenate([before, np.where(counts > 0, words.first[1:] - 1, -1)])
    key = np.zeros(len(before), np.uint64)
    some = before >= 0
    for back in range(TAIL, 0, -1):
        at = words.ends[before[some]] - back
        byte = np.full(len(before), 32, np.uint64)
        byte[some] = np.where(at >= words.starts[before[some]], data[np.maximum(at, 0)], 32)
        key = key << np.uint64(8) | byte
    return np.concatenate([text, np.arange(len(counts))]), key << np.uint64(32) | np.uint64(32 << 24) | np.concatenate([own, mark])


def _inner_symbols(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fourth and later symbols of words: their word, their order and context and symbol packed."""
    lengths = ends - starts
    many = np.maximum(lengths - 2, 0)
    word = np.repeat(np.arange(len(starts)), many)
    place = np.arange(len(word)) - np.repeat(np.cumsum(many) - many, many) + 3
    order = np.minimum(place + 1, ORDER)
    key = np.zeros(len(word), np.uint64)
    for back in range(ORDER, -1, -1):
        at = place - back
        inside = (at >= 0) & (at < lengths[word])
        byte = np.where(inside, data[np.minimum(starts[word] + np.maximum(at, 0), len(data) - 1)] if len(data) else 0, 32)
        key = key << np.uint64(8) | np.where(back <= order, byte, 0).astype(np.uint64)
    return word, order, key


def _head_symbols(heads: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first three symbols of ``heads``: their head, order and key; a word of one byte has but two."""
    third = np.flatnonzero(heads >> np.uint64(8) & np.uint64(255) != 32)
    head = np.concatenate([np.arange(len(heads)), np.arange(len(heads)), third])
    key = np.concatenate([heads >> np.uint64(16), heads >> np.uint64(8), heads[third]])
    return head, np.full(len(head), ORDER), key & np.uint64((1 << (8 * ORDER + 8)) - 1)


def _joined(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths)
    return np.frombuffer(b"".join(words), np.uint8), ends - lengths, ends


@dataclass(frozen=True)
class Trie:
    """Per order: sorted context-and-symbol keys with log10 probabilities, sorted contexts with log10 escapes."""

    keys: list[np.ndarray]
    probabilities: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]
    unseen: float

    def known(self, order: np.ndarray, key: np.ndarray) -> np.ndarray:
        """Whether ``score`` is right for each symbol: a whole trie knows all."""
        return np.ones(len(key), bool)

    def score(self, order: np.ndarray, key: np.ndarray) -> np.ndarray:
        """The log10 probability of each symbol, given its longest context's ``order``."""
        out, open_rows = np.zeros(len(key)), np.arange(len(key))
        for k in range(ORDER, -1, -1):
            reached = order[open_rows] >= k
            rows, waiting = open_rows[reached], open_rows[~reached]
            wanted = key[rows] & np.uint64((1 << (8 * (k + 1))) - 1)
            at, found = _find(self.keys[k], wanted)
            out[rows[found]] += self.probabilities[k][at[found]]
            rows, wanted = rows[~found], wanted[~found]
            if k:
                at, found = _find(self.contexts[k], wanted >> np.uint64(8))
                out[rows[found]] += self.escapes[k][at[found]]
            else:
                out[rows] += self.unseen
            open_rows = np.concatenate([rows, waiting])
        return out


@dataclass(frozen=True)
class FrequentSymbols:
    """The part of a large model that every task holds: sorted symbols with log10 probabilities."""

    symbols: np.ndarray
    probabilities: np.ndarray

    def known(self, order: np.ndarray, key: np.ndarray) -> np.ndarray:
        return _find(self.symbols, _packed(order, key))[1]

    def score(self, order: np.ndarray, key: np.ndarray) -> np.ndarray:
        """The log10 probability of each symbol; 0 for those to be looked up elsewhere."""
        at, found = _find(self.symbols, _packed(order, key))
        out = np.zeros(len(key))
        out[found] = self.probabilities[at[found]]
        return out


def _packed(order: np.ndarray, key: np.ndarray) -> np.ndarray:
    return order.astype(np.uint64) << np.uint64(56) | key


def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value is in the sorted ``table``, and whether it is there at all."""
    if not len(table):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return at, table[at] == wanted


def build_trie(order: np.ndarray, key: np.ndarray, count: np.ndarray) -> Trie:
    """Estimate the model from how often each symbol followed its longest context."""
    tables: list[tuple[np.ndarray, np.ndarray]] = [None] * (ORDER + 1)
    above = np.zeros(0, np.uint64)
    for k in range(ORDER, -1, -1):
        own = order == k
        shorter = above & np.uint64((1 << (8 * (k + 1))) - 1)
        above, place = np.unique(np.concatenate([key[own], shorter]), return_inverse=True)
        tables[k] = above, np.bincount(place, np.concatenate([count[own], np.ones(len(shorter))]), len(above))
    keys, seen = tables[0]
    total = seen.sum() + 128.5
    plain, contexts, escapes = [(seen + 0.5) / total], [np.zeros(0, np.uint64)], [np.zeros(0)]
    for k in range(1, ORDER + 1):
        keys, seen = tables[k]
        context, first, place = np.unique(keys >> np.uint64(8), return_index=True, return_inverse=True)
        times, once = np.bincount(place, seen, len(first)), np.bincount(place, seen <= 1, len(first))
        escape = (once + 0.5) / (times + once + 1)
        shorter = plain[-1][np.searchsorted(tables[k - 1][0], keys & np.uint64((1 << (8 * k)) - 1))]
        left = np.maximum(1 - np.bincount(place, shorter, len(first)), 1e-9)
        plain.append((1 - escape)[place] * seen / times[place])
        contexts.append(context)
        escapes.append(np.log10(escape / left))
    return Trie([x[0] for x in tables], [np.log10(x) for x in plain], contexts, escapes, float(np.log10(0.5 / total)))


def _least_count(counted: DataFrame, most: int) -> int:
    """The smallest count such that at most ``most`` rows of ``counted`` have it or a higher one."""
    # High counts are rounded down to a power of two, so there are few different ones.
    rounded = F.expr("if(count < 65536, count, shiftleft(1L, length(bin(count)) - 1))")
    found = counted.groupBy(rounded.alias("count")).agg(F.count(F.lit(1)).alias("n")).toArrow().sort_by([("count", "descending")])
    total = np.cumsum(found.column("n").to_numpy())
    fits = found.column("count").to_numpy()[total <= most]
    return int(fits[-1]) if len(fits) else 1 << 62


def _count_words(docs: DataFrame) -> DataFrame:
    """word and count of every word and end mark, and head and count of every word's surroundings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        heads: list[tuple[np.ndarray, np.ndarray]] = []

        def counted() -> Iterator[pa.RecordBatch]:
            key, place = np.unique(np.concatenate([x[0] for x in heads]), return_inverse=True)
            times = np.bincount(place, np.concatenate([x[1] for x in heads])).astype(np.int64)
            for word, head, count in ((list(seen), None, list(seen.values())), (None, key.view(np.int64), times)):
                columns = [pa.array(word, pa.binary()) if word is not None else pa.nulls(len(count), pa.binary())]
                columns += [pa.array(head, pa.int64()) if head is not None else pa.nulls(len(count), pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(count, pa.int64())], ["word", "head", "count"])

        for batch in batches:
            for rows in text_slices(batch, "text"):
                for text in rows.column("text").fill_null("").cast(pa.binary()).to_pylist():
                    seen.update(text.lower().split())
                seen[END] += len(rows)
                heads.append(np.unique(_heads(split_words(rows.column("text")))[1], return_counts=True))
                if len(seen) > COUNTED_AT_ONCE:
                    yield from counted()
                    seen.clear()
                    heads.clear()
        if seen:
            yield from counted()

    found = docs.select("text").mapInArrow(run, "word binary, head long, count long")
    return found.groupBy("word", "head").agg(F.sum("count").alias("count"))


def _symbol_counts(counts: DataFrame) -> DataFrame:
    """How often each symbol followed its longest context: order, key, count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.filter(pa.compute.is_valid(batch.column("word")))
            heads = batch.filter(pa.compute.is_valid(batch.column("head")))
            word, order, key = _inner_symbols(*_joined(words.column("word").to_pylist()))
            times = words.column("count").to_numpy()[word]
            head, head_order, head_key = _head_symbols(heads.column("head").to_numpy().astype(np.int64).view(np.uint64))
            order, key = np.concatenate([order, head_order]), np.concatenate([key, head_key])
            packed, place = np.unique(_packed(order, key), return_inverse=True)
            times = np.bincount(place, np.concatenate([times, heads.column("count").to_numpy()[head]]), len(packed))
            yield pa.RecordBatch.from_arrays([pa.array(packed.view(np.int64)), pa.array(times.astype(np.int64))], ["symbol", "count"])

    return counts.mapInArrow(run, "symbol long, count long").groupBy("symbol").agg(F.sum("count").alias("count"))


def _model_table(symbols: DataFrame) -> tuple[DataFrame, float]:
    """What ``build_trie`` estimates, as a table of any size, and the value of a byte never seen.

    Columns place and value: a symbol after its context, packed with its order, has its
    log10 probability; a context, marked by ``CONTEXT``, its log10 escape.
    """
    tables: list[DataFrame] = []
    for k in range(ORDER, -1, -1):
        seen = symbols.where(F.expr(f"shiftright(symbol, 56) = {k}")).select(F.expr(f"symbol & {(1 << 56) - 1}").alias("key"), "count")
        if tables:
            seen = seen.union(tables[0].select(F.expr(f"key & {(1 << (8 * k + 8)) - 1}"), F.lit(1).cast("long")))
        tables.insert(0, materialize(seen.groupBy("key").agg(F.sum("count").alias("seen"))))
    total = (tables[0].agg(F.sum("seen")).first()[0] or 0) + 128.5
    plain = tables[0].select("key", ((F.col("seen") + 0.5) / total).alias("plain"))
    values = [plain.select(F.col("key").alias("place"), F.log10("plain").alias("value"))]
    for k in range(1, ORDER + 1):
        below = plain.select(F.col("key").alias("short"), F.col("plain").alias("shorter"))
        rows = tables[k].join(below, F.expr(f"key & {(1 << (8 * k)) - 1}") == F.col("short")).withColumn("context", F.expr("shiftright(key, 8)"))
        context = Window.partitionBy("context")  # a context has 256 symbols at most
        rows = rows.select(
            "key", "context", "seen",
            F.sum("seen").over(context).alias("times"),
            F.sum(F.expr("if(seen <= 1, 1, 0)")).over(context).alias("once"),
            F.greatest(1 - F.sum("shorter").over(context), F.lit(1e-9)).alias("left"),
        ).withColumn("escape", (F.col("once") + 0.5) / (F.col("times") + F.col("once") + 1))
        plain = materialize(rows.select("key", "context", ((1 - F.col("escape")) * F.col("seen") / F.col("times")).alias("plain"), F.log10(F.col("escape") / F.col("left")).alias("value")))
        values.append(plain.select((F.col("key") + F.lit(k << 56)).alias("place"), F.log10("plain").alias("value")))
        values.append(plain.groupBy((F.col("context") + F.lit(k << 56 | CONTEXT)).alias("place")).agg(F.max("value").alias("value")))
    return reduce(DataFrame.union, values), float(np.log10(0.5 / total))


def _look_up(symbols: DataFrame, table: DataFrame, unseen: float) -> DataFrame:
    """symbol and value, its log10 probability by ``table``, of all distinct ``symbols``."""
    key = f"(symbol & {(1 << 56) - 1} & (shiftleft(1L, 8 * level + 8) - 1))"
    levels = symbols.distinct().select("symbol", F.explode(F.expr("sequence(0, cast(shiftright(symbol, 56) as int))")).alias("level"))
    places = F.expr(f"array({key}, if(level > 0, shiftright({key}, 8) + {CONTEXT}, null))")
    asked = levels.select("symbol", "level", F.posexplode(places).alias("escape", "place")).where("place is not null")
    asked = asked.withColumn("place", F.expr("place + shiftleft(cast(level as long), 56)"))
    # The two lowest orders have few entries, which all symbols ask for.
    low = asked.where("level < 2").join(F.broadcast(table.where(F.col("place") < F.lit(2 << 56))), "place", "left")
    high = asked.where("level >= 2").join(table.where(F.col("place") >= F.lit(2 << 56)), "place", "left")
    found = low.unionByName(high).where("value is not null").groupBy("symbol").agg(
        F.coalesce(F.max(F.expr("if(escape = 0, level, null)")), F.lit(-1)).alias("reached"),
        F.collect_list(F.struct("level", "escape", "value")).alias("steps"),
    )
    passed = "filter(steps, x -> if(x.escape = 0, x.level = reached, x.level > reached))"
    value = F.expr(f"aggregate({passed}, 0D, (sum, x) -> sum + x.value)") + F.when(F.col("reached") < 0, unseen).otherwise(0.0)
    return symbols.distinct().join(found.select("symbol", value.alias("value")), "symbol", "left").select("symbol", F.coalesce("value", F.lit(unseen)).alias("value"))


def _open_symbols(text: np.ndarray, item: np.ndarray, owner: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, symbol and times of what stays to be looked up: ``text`` has ``item``, ``owner`` (an item) has ``symbol``."""
    by_owner = np.argsort(owner, kind="stable")
    first, last = (np.searchsorted(owner[by_owner], item, side=x) for x in ("left", "right"))
    many = last - first
    at = np.arange(many.sum()) + np.repeat(first - (np.cumsum(many) - many), many)
    distinct, place = np.unique(symbol[by_owner][at], return_inverse=True)
    pair, times = np.unique(np.repeat(text, many) * max(len(distinct), 1) + place, return_counts=True)
    return pair // max(len(distinct), 1), distinct[pair % max(len(distinct), 1)], times


def score_documents(docs: DataFrame, training: str) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) by a model of the texts for which ``training`` holds.

    Returns doc_id, n_tokens (words and the end mark), n_known (those in the
    training texts), train_tokens, base_score (log10 probability by smoothed word
    counts) and score (log10 probability by the trie). Words are cut at ASCII
    white space with A-Z lower-cased. A null text counts as empty: one end mark.
    Repeated rows and null ids stay; other columns are ignored. Without training
    texts all bytes are equally likely. An empty table gives no rows.
    """
    counts = materialize(_count_words(docs.where(training)))
    words = counts.where("word is not null").select("word", "count")
    tokens, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    symbols = materialize(_symbol_counts(counts))
    whole = symbols.count() <= TRIE_ENTRIES
    if whole:
        found = symbols.toArrow()
        packed = found.column("symbol").to_numpy().view(np.uint64)
        trie = build_trie((packed >> np.uint64(56)).astype(np.int64), packed & np.uint64((1 << 56) - 1), found.column("count").to_numpy())
    else:
        model, unseen = _model_table(symbols)
        frequent = symbols.where(F.col("count") >= _least_count(symbols, TRIE_ENTRIES))
        found = frequent.join(model, F.col("symbol") == F.col("place")).select("symbol", "value").toArrow().sort_by("symbol")
        trie = FrequentSymbols(found.column("symbol").to_numpy().view(np.uint64), found.column("value").to_numpy())

    spread = tokens + 0.1 * (distinct + 1)
    least = _least_count(words, FREQUENT_WORDS)
    table = words.where(F.col("count") >= least).toArrow()
    data, starts, ends = _joined(table.column("word").to_pylist())
    hashes = word_hashes(Words(data, starts, ends, np.array([0, len(starts)])))
    inner_word, inner_order, inner_key = _inner_symbols(data, starts, ends)
    # Words with symbols that the tasks don't hold are left to the join with the others.
    held_whole = np.bincount(inner_word, ~trie.known(inner_order, inner_key), len(starts)) == 0
    by_hash = np.argsort(hashes)
    by_hash = by_hash[held_whole[by_hash]]
    inner = np.bincount(inner_word, trie.score(inner_order, inner_key), len(starts))[by_hash]
    base = np.log10((table.column("count").to_numpy() + 0.1) / spread)[by_hash]
    end_count = (words.where(F.col("word") == F.lit(END)).select("count").first() or [0])[0]
    end_base = float(np.log10((end_count + 0.1) / spread))
    held = docs.sparkSession.sparkContext.broadcast((trie, hashes[by_hash], inner, base))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, frequent, inner, base = held.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for rows in text_slices(batch, "text"):
                words = split_words(rows.column("text"))
                n = np.diff(words.first)
                text = np.repeat(np.arange(len(n)), n)
                hashes = word_hashes(words)
                at, known = _find(frequent, hashes)
                score, base_score = (np.zeros(len(n)) + np.bincount(text[known], x[at[known]], len(n)) for x in (inner, base))

                rare = np.flatnonzero(~known)
                _, some, place = np.unique(hashes[rare], return_index=True, return_inverse=True)
                starts, ends = words.starts[rare[some]], words.ends[rare[some]]
                word, order, key = _inner_symbols(words.data, starts, ends)
                score += np.bincount(text[rare], np.bincount(word, trie.score(order, key), len(some))[place], len(n))
                missing = ~trie.known(order, key)
                opened = [_open_symbols(text[rare], place, word[missing], _packed(order, key)[missing])]

                owner, heads = _heads(words)
                heads, head_place = np.unique(heads, return_inverse=True)
                head, order, key = _head_symbols(heads)
                head_score = np.bincount(head, trie.score(order, key), len(heads))
                score += np.bincount(owner, head_score[head_place], len(n))
                missing = ~trie.known(order, key)
                opened.append(_open_symbols(owner, head_place, head[missing], _packed(order, key)[missing]))

                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row + np.arange(len(n))),
                        rows.column("doc_id"),
                        pa.array(n + 1),
                        pa.array(np.bincount(text[known], minlength=len(n)) + (end_count > 0)),
                        pa.array(base_score + end_base),
                        pa.array(score),
                        pa.nulls(len(n), pa.binary()),
                        pa.nulls(len(n), pa.int64()),
                        pa.nulls(len(n), pa.int64()),
                    ],
                    names,
                )
                for owner, symbol, times in opened:
                    if len(owner):
                        columns = [pa.nulls(len(owner), x.type) for x in kinds]
                        columns[0], columns[7], columns[8] = pa.array(row + owner), pa.array(times), pa.array(symbol.view(np.int64))
                        yield pa.RecordBatch.from_arrays(columns, names)
                # One row for each rare word of each text, to be looked up by the join.
                pair, times = np.unique(text[rare] * max(len(some), 1) + place, return_counts=True)
                view, of = words.data.tobytes(), pair % max(len(some), 1)
                found = [view[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                columns = [pa.nulls(len(pair), x.type) for x in kinds]
                columns[0], columns[6], columns[7] = pa.array(row + pair // max(len(some), 1)), pa.array(found, pa.binary()).take(pa.array(of)), pa.array(times)
                yield pa.RecordBatch.from_arrays(columns, names)
                row += len(n)

    names = ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "word", "times", "symbol"]
    kinds = [pa.field(x, t) for x, t in zip(names, [pa.int64()] * 4 + [pa.float64()] * 2 + [pa.binary(), pa.int64(), pa.int64()], strict=True)]
    schema = "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, word binary, times long, symbol long"
    scored = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema))
    rare = scored.where("word is not null").select("row", "word", "times").join(words.where(F.col("count") < least) if whole else words, "word", "left")
    rare = rare.select(
        "row",
        *(F.lit(None).cast("long").alias(x) for x in ("doc_id", "n_tokens")),
        F.when(F.col("count") > 0, F.col("times")).alias("n_known"),
        (F.col("times") * F.log10((F.coalesce("count", F.lit(0)) + 0.1) / spread)).alias("base_score"),
        F.lit(None).cast("double").alias("score"),
    )
    together = scored.where("word is null and symbol is null").drop("word", "times", "symbol").union(rare)
    if not whole:
        opened = scored.where("symbol is not null").select("row", "symbol", "times")
        opened = opened.join(_look_up(opened.select("symbol"), model, unseen), "symbol")
        together = together.unionByName(opened.select("row", (F.col("times") * F.col("value")).alias("score")), allowMissingColumns=True)
    summed = together.groupBy("row").agg(*(F.max(x).alias(x) for x in ("doc_id", "n_tokens")), *(F.sum(x).alias(x) for x in ("n_known", "base_score", "score")))
    return summed.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
