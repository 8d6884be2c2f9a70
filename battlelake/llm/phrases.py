"""Mine the phrases whose words occur together far more often than chance, by relations of occurrences.

Level ``k`` has a relation of all places where a frequent phrase of ``k`` words starts, in the order of piece
and position.  Merging it with itself at neighbouring positions gives the candidates of ``k + 1`` words,
which are grouped and counted.  Places whose phrase isn't frequent leave the relation before the next level,
so it shrinks quickly.

The relation is kept in blocks of whole documents, one row per block.  Positions leave a gap between pieces,
so neighbouring positions always lie in one piece, and a block never needs another block's places.  Each block
counts its own phrases first: what Spark groups is one row per phrase and block, so not even the commonest
phrase makes a large group.  Among phrases of one length,
a frequent one is named by the first block that has it and its number there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from battlelake.llm.batches import rows_per_batch
from battlelake.session import write_and_read

WORDS_PER_BLOCK = 1_500_000
_PIECE = re.compile(rb"[.,;:!?\x0A-\x0D]")
#: ``places`` holds the number of the phrase that starts at each position, -1 where none does.
_WORDS = "block bigint, places binary, phrases array<struct<lang: string, word: string, n: bigint>>"
_PAIRS = "block bigint, places binary, phrases array<struct<head: bigint, tail: bigint, n: bigint>>"
_WORDS_SCHEMA = pa.schema([("block", pa.int64()), ("places", pa.binary()), ("phrases", pa.list_(pa.struct([("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())])))])
_PAIRS_SCHEMA = pa.schema([("block", pa.int64()), ("places", pa.binary()), ("phrases", pa.list_(pa.struct([("head", pa.int64()), ("tail", pa.int64()), ("n", pa.int64())])))])
#: A phrase's name is its block times this, plus its number in the block.
_PER_BLOCK = 1 << 32


def _word_block(block: int, places: list[int], names: dict[tuple[str, bytes], int]) -> pa.RecordBatch:
    places = np.array(places, dtype="<i4")
    counts = np.bincount(places[places >= 0], minlength=len(names))
    langs, words = zip(*names) if names else ((), ())
    phrases = pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(words, pa.binary()).cast(pa.string()), pa.array(counts.astype(np.int64))], ["lang", "word", "n"])
    return pa.RecordBatch.from_arrays([pa.array([block]), pa.array([places.tobytes()], pa.binary()), pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), phrases)],
                                      schema=_WORDS_SCHEMA)


def _word_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of word places from (lang, text)."""
    block, places, names = TaskContext.get().partitionId() << 10, [], {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            number = names.setdefault
            for piece in _PIECE.split(text.as_py().lower() if text.is_valid else b""):  # bytes: only A-Z change case
                found = piece.split()  # at spaces and tabs, as other white space ends a piece
                if found:
                    places += [number((lang, word), len(names)) for word in found]
                    places.append(-1)
            if len(places) >= WORDS_PER_BLOCK:
                yield _word_block(block, places, names)
                block, places, names = block + 1, [], {}
    if places:
        yield _word_block(block, places, names)


def _longer_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of places one word longer, from (block, places, frequent phrases' numbers, their names)."""
    for batch in batches:
        for block, places, numbers, names in zip(*batch.columns):
            places, numbers, names = np.frombuffer(places.as_buffer(), "<i4"), numbers.values.to_numpy(), names.values.to_numpy()
            known = np.full(max(places.max(initial=-1), numbers.max(initial=-1)) + 2, -1, dtype="<i4")  # its last entry serves -1
            known[numbers] = np.arange(len(numbers), dtype="<i4")
            known = known[places]
            starts = np.nonzero((known[:-1] >= 0) & (known[1:] >= 0))[0]
            pairs = known[starts] * np.int64(len(names))
            pairs += known[starts + 1]
            pairs, found, counts = np.unique(pairs, return_inverse=True, return_counts=True)
            longer = np.full(len(places), -1, dtype="<i4")
            longer[starts] = found
            phrases = pa.StructArray.from_arrays([pa.array(names[pairs // len(names)]), pa.array(names[pairs % len(names)]), pa.array(counts)], ["head", "tail", "n"])
            yield pa.RecordBatch.from_arrays([pa.array([block.as_py()]), pa.array([longer.tobytes()], pa.binary()),
                                              pa.ListArray.from_arrays(pa.array([0, len(pairs)], pa.int32()), phrases)], schema=_PAIRS_SCHEMA)


def frequent(blocks: DataFrame, keys: list[str], least: int) -> DataFrame:
    """(holder, name, total, keys): phrases found ``least`` times over all blocks, one row per block that has them."""
    rows = blocks.select("block", F.posexplode("phrases").alias("number", "phrase"))
    rows = rows.select((F.col("block") * _PER_BLOCK + F.col("number")).alias("holder"), *[F.col(f"phrase.{key}").alias(key) for key in keys], "phrase.n")
    alike = Window.partitionBy(*keys)  # one row per block
    rows = rows.withColumns({"total": F.sum("n").over(alike), "name": F.min("holder").over(alike)})
    return rows.where(F.col("total") >= least).select("holder", "name", "total", *keys)


def _known(blocks: DataFrame, rows: DataFrame) -> DataFrame:
    """Each block's places with the numbers and names of its frequent phrases; blocks without any are dropped."""
    own = F.array_sort(F.collect_list(F.struct((F.col("holder") % _PER_BLOCK).cast("int").alias("number"), "name")))
    lists = rows.groupBy(F.floor(F.col("holder") / F.lit(_PER_BLOCK)).cast("bigint").alias("block")).agg(own.alias("own"))
    return blocks.select("block", "places").join(lists, "block").select("block", "places", "own.number", "own.name")


def lift(together: Column, total: Column, left: Column, right: Column) -> Column:
    """``floor(1000 * together * total / (left * right))`` of non-negative integers, exact where products pass 64 bits."""
    together, total, left, right = (number.cast("decimal(19,0)") for number in (together, total, left, right))
    return F.call_function("div", together * total * 1000, left * right)


def mine_phrases(docs: DataFrame, least: int = 100, longest: int = 5, absorbed_percent: int = 100, top: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words: lang, rank, phrase, a, l, r, n and score.

    ``a`` counts a phrase, ``n`` all words of its language.  The score is 1000 times how much commoner the phrase
    is than if its two parts, found ``l`` and ``r`` times, were independent, for the cut that makes it smallest.
    A phrase goes if one with a further word is at least ``absorbed_percent`` in a hundred as common.  Pieces end at
    punctuation and line ends, and only A-Z change case.  Null texts are empty, a null language is ``und``.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    blocks = write_and_read(texts.mapInArrow(_word_places, _WORDS), "phrase-places")
    totals = blocks.select(F.explode("phrases").alias("word")).groupBy("word.lang").agg(F.sum("word.n").alias("n"))
    rows = write_and_read(frequent(blocks, ["lang", "word"], least), "phrases")
    own = F.col("total")
    none = F.array().cast("array<bigint>")
    shorter = rows.where("holder = name").select("name", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "total", none.alias("lefts"), none.alias("rights"))
    levels, absorbed = [], []
    for size in range(2, longest + 1):
        with rows_per_batch(docs.sparkSession, 1):  # a block is megabytes long
            blocks = write_and_read(_known(blocks, rows).mapInArrow(_longer_places, _PAIRS), "phrase-places")
        rows = write_and_read(frequent(blocks, ["head", "tail"], least), "phrases")
        heads = shorter.select(F.col("name").alias("head"), "lang", "phrase", F.array_append("lefts", own).alias("lefts"))
        tails = shorter.select(F.col("name").alias("tail"), "last", F.array_prepend("rights", own).alias("rights"))
        shorter = write_and_read(rows.where("holder = name").join(heads, "head").join(tails, "tail").select(
            "name", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "total", "lefts", "rights", "head", "tail"), "phrases")
        levels.append(shorter.withColumn("size", F.lit(size)))
        for part, count in (("head", F.element_at("lefts", -1)), ("tail", F.element_at("rights", 1))):
            absorbed.append(shorter.where(own * 100 >= count * absorbed_percent).select(F.col(part).alias("name"), F.lit(size - 1).alias("size")))

    def union(tables: list[DataFrame]) -> DataFrame:
        together = tables[0]
        for table in tables[1:]:
            together = together.unionByName(table)
        return together

    found = union([level.drop("head", "tail") for level in levels]).join(union(absorbed).distinct(), ["name", "size"], "left_anti").join(totals, "lang")
    # rights[k] counts the words behind the first k
    cuts = F.transform(F.arrays_zip("lefts", "rights"), lambda cut, at: F.struct(
        lift(own, F.col("n"), cut["lefts"], cut["rights"]).alias("score"), at, cut["lefts"].alias("l"), cut["rights"].alias("r")))
    found = found.select("lang", "phrase", own.alias("a"), "n", F.array_min(cuts).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")
