"""Scores of texts by a class-based bigram model.

Words are put into classes by exchange clustering: each word moves to the class
that makes the training text most probable, given how often every class comes
before and after it. A text's probability is then the product of the steps from
class to class and of each word within its class.

Every word is put into the class that suits it best. The most frequent ones, which
make up most of any text, settle first. Each of the others, however many they are,
then takes its best class in a Spark job. The number of classes grows with the
vocabulary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipnotes.llm.common import table, written

# Words that every task holds in memory. The others are looked up by joins.
HELD = 50_000
PASSES = 4
# Distinct words counted in memory before they are passed on.
COUNTED = 150_000
# Items whose counts of neighbours are passed on in one row.
TOGETHER = 8
# The item and the class of a text's end.
END = 0


def class_count(words: int) -> int:
    """How many classes a vocabulary is put into: 32 for 400,000 words, twice as many for 16 times the words."""
    return 2 + round(1.2 * words**0.25)


def tokens(text: str | None) -> list[bytes]:
    """The words that ASCII white space separates, with A-Z lower-cased."""
    return (text or "").encode().lower().split()


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, at most 1,000 at a time."""
    return (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000))


def strings(words: list[bytes]) -> pa.Array:
    """``words`` as a column of strings."""
    return pa.array(words, pa.binary()).cast(pa.string())


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each ``word`` comes in all of ``text``, as ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([strings(list(n)), pa.array(n.values(), pa.int64())], ["word", "n"])

        n: Counter = Counter()
        for b in pieces(batches):
            for text in b.column("text").to_pylist():
                n.update(tokens(text))
                if len(n) > COUNTED:
                    yield rows()
                    n.clear()
        if n:
            yield rows()

    found = docs.select("text").mapInArrow(count, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


class Items(dict):
    """The item of each word: its own if it is held, else one that all others share."""

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.get, words, repeat(1 + len(self))), np.int32, len(words))


def numbers(column: pa.Array, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all texts of ``column`` in a row, and how many each text has.

    A text's are one binary value of the narrowest integers that hold the ``largest`` number.
    """
    rows, kind = column.to_pylist(), np.min_scalar_type(largest)
    found = np.frombuffer(b"".join(rows), kind).astype(np.int32)
    return found, np.fromiter(map(len, rows), np.int64, len(rows)) // kind.itemsize


def as_items(docs: DataFrame, items: Items) -> DataFrame:
    """``docs`` with the ``items`` of each text and its end, and its ``rarer`` words, instead of ``text``.

    The items are one binary value, as ``numbers`` reads it, which Spark passes on without a look at each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, held = shared.value, len(shared.value)
        for b in pieces(batches):
            found, rarer, ends = [], [], [0]
            for text in b.column("text").to_pylist():
                words = tokens(text)
                row = items.of(words)
                found.append(np.append(row, END).astype(np.min_scalar_type(held + 1)).tobytes())
                rarer.extend(compress(words, (row > held).tobytes()))
                ends.append(len(rarer))
            names = [c for c in b.schema.names if c != "text"]
            lists = [pa.array(found, pa.binary()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), strings(rarer))]
            yield pa.RecordBatch.from_arrays([*map(b.column, names), *lists], [*names, "items", "rarer"])

    lists = {"items": T.BinaryType(), "rarer": T.ArrayType(T.StringType())}
    fields = [*docs.drop("text").schema, *(T.StructField(k, v) for k, v in lists.items())]
    return docs.mapInArrow(look_up, T.StructType(fields))


def counted(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Rows of ``counts`` by their key ``at``, each as a binary value of the narrowest integers that hold it."""
    values = [n.astype(np.min_scalar_type(n.max())).tobytes() for n in counts.values()]
    return pa.RecordBatch.from_arrays([pa.array(counts, pa.int32()), pa.array(values, pa.binary())], ["at", "n"])


def added(batches: Iterable[pa.RecordBatch], size: int) -> dict[int, np.ndarray]:
    """The sums of all rows of ``counted`` by their key, each of ``size`` numbers."""
    sums: dict[int, np.ndarray] = {}
    for b in batches:
        for at, n in zip(b.column("at").to_pylist(), b.column("n").to_pylist()):
            sums[at] = sums.get(at, 0) + np.frombuffer(n, f"u{len(n) // size}").astype(np.int64)
    return sums


def neighbours(texts: DataFrame, classes: np.ndarray, k: int) -> np.ndarray:
    """How often each of ``k`` classes comes right before and right after each item, side by side.

    Every task counts all items and passes its counts on, a few items in a row, for other tasks to add up.
    """
    shared = texts.sparkSession.sparkContext.broadcast(classes.astype(np.int32))
    rows, size = -(-len(classes) // TOGETHER), TOGETHER * 2 * k

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = shared.value
        before, after = (np.zeros(rows * TOGETHER * k, np.int64) for _ in range(2))
        for b in batches:
            # Each text closes with an end, which also comes before the next one.
            now, _ = numbers(b.column("items"), len(classes) - 1)
            last, cls = np.append(np.int32(END), now[:-1]), classes[now]
            before += np.bincount(now * k + np.append(classes[END], cls[:-1]), minlength=len(before))
            after += np.bincount(last * k + cls, minlength=len(after))
        both = np.hstack([before.reshape(-1, k), after.reshape(-1, k)]).reshape(rows, size)
        yield counted({i: both[i] for i in np.flatnonzero(both.any(axis=1))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield counted(added(batches, size))

    kind = "at int, n binary"
    found = texts.select("items").mapInArrow(count, kind).repartition("at").mapInArrow(add, kind).toArrow()
    out = np.zeros((rows, size))
    for at, n in added(found.to_batches(), size).items():
        out[at] = n
    return out.reshape(-1, 2 * k)[: len(classes)]


def steps(near: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each other one."""
    k = near.shape[1] // 2
    out = np.zeros((k, k))
    np.add.at(out, classes, near[:, k:])
    return out


def exchange(near: np.ndarray, classes: np.ndarray, fixed: tuple[int, ...] = (END,)) -> np.ndarray:
    """Move each item but the ``fixed`` ones, from the most frequent on, to the class that makes the text most probable.

    A class other than the last one must also make up for what it costs to name it.
    This keeps words that were seen too little to tell in the last class.
    """

    def f(n: np.ndarray) -> np.ndarray:
        n = np.maximum(n, 0)
        return n * np.log(np.maximum(n, 1))

    k = near.shape[1] // 2
    classes, step = classes.copy(), steps(near, classes)
    sizes = near[:, k:].sum(axis=1)
    size = np.bincount(classes, weights=sizes, minlength=k)
    for i in np.argsort(-sizes, kind="stable"):
        if i in fixed or not sizes[i]:
            continue
        a, before, after = classes[i], near[i, :k], near[i, k:]
        step[a] -= after
        step[:, a] -= before
        size[a] -= sizes[i]
        gain = (f(step + after) - f(step)).sum(axis=1) + (f(step.T + before) - f(step.T)).sum(axis=1)
        gain -= 2 * (f(size + sizes[i]) - f(size))
        gain[:-1] -= np.log(k)
        gain[END] = -np.inf
        classes[i] = b = int(gain.argmax())
        step[b] += after
        step[:, b] += before
        size[b] += sizes[i]
    return classes


def class_steps(texts: DataFrame, k: int, classes: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """How often each of ``k`` classes follows each other one in the ``classes`` of all batches of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(k * k, np.int64)
        for b in batches:
            now = classes(b).astype(np.int64)
            n += np.bincount(np.append(END, now[:-1]) * k + now, minlength=len(n))
        seen = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n[seen])], ["step", "n"])

    out = np.zeros(k * k)
    for r in texts.mapInArrow(count, "step bigint, n bigint").groupBy("step").agg(F.sum("n").alias("n")).collect():
        out[r["step"]] = r["n"]
    return out.reshape(k, k)


def cluster(texts: DataFrame, items: int, k: int, passes: int = PASSES) -> tuple[np.ndarray, np.ndarray]:
    """The classes of ``items``, learnt from the ``items`` of all ``texts``, and the steps between them.

    At first the most frequent items have a class each and all others share one,
    as each is best told by the frequent words around it. The last item, which
    stands for all rarer words, stays there.
    """
    classes = np.minimum(np.arange(items), k - 1)
    classes[-1] = k - 1
    for _ in range(passes):
        classes = exchange(neighbours(texts, classes, k), classes, fixed=(END, items - 1))
    shared = texts.sparkSession.sparkContext.broadcast(classes)
    last = items - 1
    return classes, class_steps(texts.select("items"), k, lambda b: shared.value[numbers(b.column("items"), last)[0]])


def likely(step: np.ndarray) -> np.ndarray:
    """The probability of each class after each other one, drawn towards how usual the class is."""
    k = len(step)
    usual = (step.sum(axis=0) + 1) / (step.sum() + k)
    return (step + k * usual) / (step.sum(axis=1, keepdims=True) + k)


def rarer_words(texts: DataFrame, classes: np.ndarray, step: np.ndarray) -> DataFrame:
    """The ``class`` of every rarer ``word`` of ``texts``, and how often the word comes, as ``n``.

    It is the class that makes the places where the word stands most probable, chosen as in ``exchange``.
    """
    k, shared = len(step), texts.sparkSession.sparkContext.broadcast(classes)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = shared.value
        for b in pieces(batches):
            items, _ = numbers(b.column("items"), len(classes) - 1)
            at, now = np.flatnonzero(items == len(classes) - 1), classes[items]
            # As every text closes with an end, the one before the first word is the last of all.
            near = (now[at - 1] * k + now[(at + 1) % len(now)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([b.column("rarer").flatten(), pa.array(near)], ["word", "near"])

    # What a class gains from one place next to each class: rows for those before, then those after.
    p = np.log(likely(step))
    gain = np.vstack([p - np.log(np.maximum(step.sum(axis=0), 1)), p.T])[:, END + 1 :]
    cost = np.log(k)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chosen(words: pa.Array, near: np.ndarray) -> pa.RecordBatch:
            value = near @ gain
            value[:, :-1] -= cost
            best = (value.argmax(axis=1) + END + 1).astype(np.int16)
            return pa.RecordBatch.from_arrays([words, pa.array(near[:, :k].sum(axis=1)), pa.array(best)], names)

        names, last = ["word", "n", "class"], None
        for b in batches:
            coded = b.column("word").dictionary_encode()
            words, at = coded.dictionary, coded.indices.to_numpy().astype(np.int64) * 2 * k
            before, after = np.divmod(b.column("near").to_numpy(), k)
            near = np.bincount(np.append(at + before, at + k + after), minlength=len(words) * 2 * k).reshape(-1, 2 * k)
            if last and last[0][0] == words[0]:
                near[0] += last[1][0]
            elif last:
                yield chosen(*last)
            # More places of the last word may follow.
            yield chosen(words[:-1], near[:-1])
            last = words[-1:], near[-1:]
        if last:
            yield chosen(*last)

    # No rarer word is frequent, so the rows can go to their words as they are. Sorted, those of a word are in a row.
    found = texts.select("items", "rarer").mapInArrow(find, "word string, near int")
    found = found.repartition("word").sortWithinPartitions("word")
    return found.mapInArrow(choose, "word string, n bigint, class smallint")


@dataclass(frozen=True)
class ClassedTexts:
    """Texts as classes, and what the training texts tell about words and classes.

    ``rows`` holds the other columns as ``kept``, the ``classes`` of the words and the
    end, the number ``known`` of them, and ``own``, the sum of log10(count + 1).
    ``sizes`` is the sum of count + 1 over each class.
    """

    rows: DataFrame
    sizes: np.ndarray
    tokens: int
    distinct: int


def classed_texts(docs: DataFrame, training: str, held: int = HELD) -> ClassedTexts:
    """Learn the classes of all words where ``training`` is true, and write every ``text`` as classes."""
    training_docs = docs.filter(F.col(training))
    counts = written(word_counts(training_docs), "word-counts")
    ends = training_docs.count()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(held).collect()
    items = Items((r["word"].encode(), i) for i, r in enumerate(top, 1))

    # In a struct, the other columns meet none of the names used here.
    kept = F.struct(*[docs[c] for c in docs.columns if c != "text"])
    texts = docs.select(F.monotonically_increasing_id().alias("_row"), kept.alias("kept"), "text")
    texts = written(as_items(texts, items), "items")
    k = class_count(total["v"])
    learnt = texts.filter(F.col("kept")[training])
    classes, step = cluster(learnt, len(top) + 2, k)
    rarer = written(rarer_words(learnt, classes, step), "rarer-words")

    # An unknown word counts as one more word, in the class with most words that come once.
    own = np.array([ends, *(r["n"] for r in top), 0]) + 1.0
    sizes, once = np.bincount(classes[:-1], own[:-1], k), np.bincount(classes[:-1], own[:-1] == 2, k)
    once[END] = -1
    found = rarer.groupBy("class").agg(F.sum(F.col("n") + 1).alias("n"), F.count_if(F.col("n") == 1).alias("once"))
    for r in found.collect():
        sizes[r["class"]] += r["n"]
        once[r["class"]] += r["once"]
    classes[-1] = once.argmax()
    sizes[classes[-1]] += 1
    shared = docs.sparkSession.sparkContext.broadcast((classes, np.log10(own)))

    def held_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, own = shared.value
        # Rarer words are marked by a number that is no class.
        marked = np.append(classes[:-1], k).astype(np.min_scalar_type(k))
        for b in pieces(batches):
            now, lengths = numbers(b.column("items"), len(classes) - 1)
            ends = np.cumsum(np.append(0, lengths))
            cls = [marked[now[i:j]].tobytes() for i, j in zip(ends, ends[1:])]
            sums = [np.add.reduceat(x, ends[:-1]) for x in (own[now], (own[now] > 0).astype(np.int64))]
            columns = [b.column("_row"), b.column("kept"), pa.array(cls, pa.binary()), *map(pa.array, sums)]
            yield pa.RecordBatch.from_arrays(columns, ["_row", "kept", "classes", "own", "known"])

    def fill_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unknown = shared.value[0][-1]
        for b in pieces(batches):
            now, lengths = numbers(b.column("classes"), k)
            starts, places = np.cumsum(np.append(0, lengths[:-1])), np.flatnonzero(now == k)
            now[places] = unknown
            # The rarer words that training texts have, each at its place among the text's rarer words.
            first = np.repeat(np.searchsorted(places, starts), b.column("pos").value_lengths().fill_null(0).to_numpy())
            at = places[first + b.column("pos").flatten().to_numpy()]
            n, now[at] = np.divmod(b.column("found").flatten().to_numpy(), k)
            value, known = np.zeros(len(now)), np.zeros(len(now), np.int64)
            value[at], known[at] = np.log10(n + 1.0), 1
            sums = [b.column(c).to_numpy() + np.add.reduceat(x, starts) for c, x in (("own", value), ("known", known))]
            lists = pa.ListArray.from_arrays(np.append(starts, len(now)).astype(np.int32), now.astype(np.int16))
            yield pa.RecordBatch.from_arrays([b.column("kept"), lists, *map(pa.array, sums)], names)

    # The class and count of a word go to its text as one number. Both lists have the same order, as one
    # aggregation fills them.
    words = texts.select("_row", F.posexplode("rarer").alias("pos", "word"))
    words = words.join(rarer.select("word", (F.col("n") * k + F.col("class")).alias("found")), "word")
    words = words.groupBy("_row").agg(F.collect_list("pos").alias("pos"), F.collect_list("found").alias("found"))
    names, kept = ["kept", "classes", "own", "known"], texts.schema["kept"]
    sums = [T.StructField("own", T.DoubleType()), T.StructField("known", T.LongType())]
    rows = texts.select("_row", "kept", "items").mapInArrow(
        held_words, T.StructType([texts.schema["_row"], kept, T.StructField("classes", T.BinaryType()), *sums])
    )
    rows = rows.join(words, "_row", "left").drop("_row").mapInArrow(
        fill_in, T.StructType([kept, T.StructField("classes", T.ArrayType(T.ShortType())), *sums])
    )
    return ClassedTexts(written(rows, "classes"), sizes, total["n"] + ends, total["v"] + (ends > 0))


def score_texts(docs: DataFrame, training: str = "training", held: int = HELD) -> DataFrame:
    """Score every ``text`` by the classes and counts of the rows where ``training`` is true.

    Returns the other columns and, for each row, ``n_tokens`` (its words and one
    end), ``n_known`` (those that the training texts have), ``train_tokens``,
    ``base_score`` (log10 probability by add-one word counts alone) and ``score``
    (by the class model). A null text is empty, and repeated rows are scored
    alike. Without training texts every token is unknown. Input columns with the
    names of the results are replaced. ``held`` words are kept in the memory of
    every task.
    """
    docs = docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")
    texts = classed_texts(docs, training, held)
    k, learnt = len(texts.sizes), texts.rows.filter(F.col("kept")[training]).select("classes")
    step = np.log10(likely(class_steps(learnt, k, lambda b: b.column("classes").flatten().to_numpy())))
    value = step - np.log10(np.maximum(texts.sizes, 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches):
            now, sizes = b.column("classes").flatten().to_numpy(), b.column("classes").value_lengths().to_numpy()
            sums = np.add.reduceat(value[np.append(END, now[:-1]), now], np.cumsum(np.append(0, sizes[:-1])))
            columns = [*map(b.column, ("kept", "own", "known")), pa.array(sizes.astype(np.int64)), pa.array(sums)]
            yield pa.RecordBatch.from_arrays(columns, ["kept", "own", "known", "size", "class"])

    fields = [texts.rows.schema[c] for c in ("kept", "own", "known")]
    fields += [T.StructField("size", T.LongType()), T.StructField("class", T.DoubleType())]
    return texts.rows.mapInArrow(score, T.StructType(fields)).select(
        "kept.*",
        F.col("size").alias("n_tokens"),
        F.col("known").alias("n_known"),
        F.lit(texts.tokens).cast("long").alias("train_tokens"),
        (F.col("own") - F.col("size") * F.lit(float(np.log10(texts.tokens + texts.distinct + 1)))).alias("base_score"),
        (F.col("own") + F.col("class")).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is, by a model of all those that are not held out (a seventh is)."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = docs.withColumn("held_out", held_out).withColumn("training", ~held_out)
    return score_texts(docs).drop("training")
