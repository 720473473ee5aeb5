"""Removing lines that repeat across documents, keeping each line's first document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loanlens.llm.common import LOWER, UPPER, free_name, read
from loanlens.session import ensure_checkpoint_dir

MIN_CHARS = 10
# Lines are looked at in about this many sampled occurrences to find very common ones; a line
# that makes up at least 1 in HOT_SHARE of them is treated as common.
HOT_SAMPLE, HOT_SHARE = 100_000, 5_000
WHITE = " \t\n\x0b\x0c\r"
# Size of the table that tells which documents lose lines, as a power of two of bits: 8 megabytes.
FLAG_BITS = 26


def _line_key(line: Column) -> Column:
    """The line without outer white space, A-Z lower-cased; plain ASCII lines take the quick way."""
    bare = F.trim(line, F.lit(WHITE))
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def line_keep_maps(spark: SparkSession, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                   min_chars: int = MIN_CHARS) -> DataFrame:
    """Which lines each document keeps, as compressed bitmaps: doc_id, dropped.

    ``dropped`` maps the index of a 64-line word to a bitmap of the lines that
    go; words without any are left out, as are documents that keep everything.
    A line of at least ``min_chars`` characters goes if a smaller doc_id holds
    it too.  Only hashes move: 96-bit line hashes are range-partitioned and
    sorted by document and position, and a streaming pass compares each
    occurrence with the first.  Very common lines would crowd one range, so
    their first document is found by a minimum combined before the shuffle
    and their occurrences are marked where they are.  The sample that finds
    common lines only chooses between these two exact ways.
    Rows without a doc_id neither lose lines nor cause others to.
    """
    ensure_checkpoint_dir(spark)
    key = F.col("key")
    seen = (docs.where(F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("doc_id"), F.posexplode(F.split(F.col(text_col), "\n")).alias("pos", "line"))
            .select("doc_id", "pos", _line_key(F.col("line")).alias("key")).where(F.char_length(key) >= min_chars)
            .select("doc_id", "pos", F.xxhash64(key).alias("h"), F.hash(key).alias("h2")).checkpoint())
    line = ["h", "h2"]
    sampled = seen.sample(min(1.0, HOT_SAMPLE / max(1, seen.count())), 3)
    common = sampled.groupBy(*line).count().where(F.col("count") > HOT_SAMPLE // HOT_SHARE).select(*line)
    first_common = seen.join(F.broadcast(common), line).groupBy(*line).agg(F.min("doc_id").alias("first"))
    marked = seen.join(F.broadcast(first_common), line, "left")

    order = W.partitionBy(*line).orderBy("doc_id", "pos")
    ranged = (marked.where("first is null").select("doc_id", "pos", *line).repartitionByRange(*line)
              .withColumn("first", F.first("doc_id").over(order)))
    gone = marked.where("first is not null").select("doc_id", "pos", *line, "first").union(ranged).where("doc_id > first")
    words = gone.groupBy("doc_id", F.shiftright("pos", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, pos & 63)")).alias("bits"))
    return words.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def _slot(doc_id: Column) -> Column:
    return F.xxhash64(doc_id).bitwiseAND((1 << FLAG_BITS) - 1)


def _may_lose_lines(docs: DataFrame, maps: DataFrame, id_col: str, name: str) -> DataFrame:
    """``docs`` with a column that is false only for documents that keep all their lines.

    A bit for each hash of an id tells them apart, in a table of fixed size.
    """
    bucket, bits = f"{name}_bucket", f"{name}_bits"
    slot = _slot(F.col("doc_id"))
    flags = maps.groupBy(F.bitmap_bucket_number(slot).alias(bucket)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias(bits))
    slot = _slot(F.col(id_col))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring(F.col(bits), F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return (docs.withColumn(bucket, F.when(F.col(id_col).isNotNull(), F.bitmap_bucket_number(slot))).join(F.broadcast(flags), bucket, "left")
            .withColumn(name, F.coalesce(F.getbit(byte, place.bitwiseAND(7).cast("int")) == 1, F.lit(False))).drop(bucket, bits))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = MIN_CHARS, n_lines: str = "n_lines", n_dropped: str = "n_dropped") -> DataFrame:
    """The documents without their repeated lines, plus ``n_lines`` (before) and ``n_dropped``.

    All other columns of ``docs`` stay as they are, unless they bear one of
    those two names, which the caller can choose.  A null or empty text is one
    empty line and comes back as an empty text.  Rows that repeat a doc_id are
    taken to be copies.  Only documents that lose lines move to their bitmaps;
    all others stay where they are read.
    """
    owner, dropped, loses = (free_name(docs, n) for n in ("_lines_of", "_lines_gone", "_lines_lost"))
    maps = line_keep_maps(spark, docs, id_col=id_col, text_col=text_col, min_chars=min_chars).checkpoint()
    marked = _may_lose_lines(docs, maps, id_col, loses)
    bitmaps = maps.select(F.col("doc_id").alias(owner), F.col("dropped").alias(dropped))
    moved = marked.where(F.col(loses))
    joined = (moved.join(bitmaps, moved[id_col] == bitmaps[owner], "left").drop(owner)
              .unionByName(marked.where(~F.col(loses)).withColumn(dropped, F.lit(None).cast(bitmaps.schema[dropped].dataType))))
    text, gone = F.coalesce(F.col(text_col), F.lit("")), F.col(dropped)
    kept = F.filter(F.split(text, "\n"), lambda _, i: F.coalesce(
        F.getbit(F.try_element_at(gone, F.shiftright(i, 6)), i % 64), F.lit(0)) == 0)
    return joined.withColumns({
        text_col: F.when(gone.isNull(), text).otherwise(F.array_join(kept, "\n")),
        n_lines: F.size(F.split(text, "\n")).cast("long"),
        n_dropped: F.coalesce(F.aggregate(F.map_values(gone), F.lit(0), lambda n, w: n + F.bit_count(w)),
                                F.lit(0)).cast("long"),
    }).drop(dropped, loses)


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped and a digest of the text that stays."""
    return drop_repeated_lines(spark, read(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
