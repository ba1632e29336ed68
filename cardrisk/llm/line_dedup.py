"""Line deduplication across documents, answered with compressed keep bitmaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.text import BLANKS, caseless
from cardrisk.session import run_dir, staged

#: A line key holding over 1/HOT_SHARE of all lines is decided apart from the sorted stream.
HOT_SHARE = 1000
#: Entries of the frequent-items sketch; its error, 3.5 / entries of all lines, is well under 1/HOT_SHARE.
SKETCH_ENTRIES = 16_384


def _copy() -> Column:
    """A hash of the text, telling apart different texts under one document id."""
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("_copy")


def line_keys(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """One row per line worth comparing: its document, position and 128-bit key hash."""
    trimmed = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(BLANKS)))
    return (docs.select("doc_id", _copy(), F.posexplode(trimmed).alias("position", "line"))
            .where(F.char_length("line") >= min_length)
            .withColumn("key", caseless(F.col("line")))
            .select("doc_id", "_copy", "position",
                    F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))


def _hot_lines(lines: DataFrame) -> DataFrame:
    """Document count and first occurrence of the line keys that hold over 1/HOT_SHARE of all lines.

    At most ``HOT_SHARE`` rows, whatever the input, so the result can be broadcast.
    """
    total = F.count("*").alias("total")
    top = F.expr(f"approx_top_k(h1, {HOT_SHARE}, {SKETCH_ENTRIES})").alias("top")
    hot = (lines.agg(total, top).select("total", F.explode("top").alias("entry"))
           .where(F.col("entry.count") * HOT_SHARE >= F.col("total"))
           .select(F.col("entry.item").alias("h1")))
    per_document = (lines.join(F.broadcast(hot), "h1").groupBy("h1", "h2", "doc_id", "_copy")
                    .agg(F.min("position").alias("position")))
    return per_document.groupBy("h1", "h2").agg(
        F.count("*").alias("n_documents"), F.min(F.struct("doc_id", "_copy", "position")).alias("first"))


def keep_bitmaps(docs: DataFrame, min_documents: int = 2, keep_first: bool = True,
                 min_length: int = 1) -> DataFrame:
    """Decide for every line whether it stays, and return the decisions instead of text.

    A line's key is the line without surrounding white space, A-Z lower-cased.
    Keys found in at least ``min_documents`` documents lose their lines, all but
    the first occurrence (by document id, then position) if ``keep_first``.
    Keys under ``min_length`` characters always stay.

    Returns ``doc_id``, ``_copy`` and ``keep``, a map from block number to a
    64-bit mask of the lines that stay in that block of 64 lines. Blocks that
    stay whole are left out, and so are documents that lose nothing.

    Key hashes are dealt out by range and sorted by document and position, so
    one pass over each run of equal hashes settles its lines. The few keys that
    could fill a task alone are counted first and settled where they stand.
    """
    lines = staged(line_keys(docs, min_length), run_dir(docs.sparkSession, "line-keys"))
    hot = staged(_hot_lines(lines), run_dir(docs.sparkSession, "hot-lines"))

    runs = (lines.join(F.broadcast(hot.select("h1", "h2")), ["h1", "h2"], "left_anti")
            .repartitionByRange("h1", "h2"))
    key = Window.partitionBy("h1", "h2")
    in_document = Window.partitionBy("h1", "h2", "doc_id", "_copy").orderBy("position")
    ordered = key.orderBy("doc_id", "_copy", "position")
    # Rows alike in id and text share their decisions, so both have the first occurrence.
    settled = (runs.withColumn("nth", F.rank().over(ordered))
               .withColumn("nth_here", F.row_number().over(in_document))
               .withColumn("n_documents", F.sum(F.when(F.col("nth_here") == 1, 1)).over(key))
               .select("doc_id", "_copy", "position", "n_documents", (F.col("nth") == 1).alias("is_first")))
    hot_settled = (lines.join(F.broadcast(hot), ["h1", "h2"])
                   .select("doc_id", "_copy", "position", "n_documents",
                           F.struct("doc_id", "_copy", "position").eqNullSafe(F.col("first")).alias("is_first")))

    dropped = settled.unionByName(hot_settled).where(F.col("n_documents") >= min_documents)
    if keep_first:
        dropped = dropped.where(~F.col("is_first"))
    bit = F.expr("shiftleft(1L, position % 64)")
    return (dropped.groupBy("doc_id", "_copy", F.expr("position div 64").cast("int").alias("block"))
            .agg(F.bitwise_not(F.bit_or(bit)).alias("mask"))
            .groupBy("doc_id", "_copy")
            .agg(F.map_from_entries(F.collect_list(F.struct("block", "mask"))).alias("keep")))


def drop_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply ``keep_bitmaps`` to whole documents.

    Every row and column of ``docs`` comes back with ``text`` rebuilt from the
    lines that stay, and with ``n_lines`` and ``n_dropped`` added (replacing
    columns of these names). Null text has one empty line and stays null. Rows
    alike in id and text lose the same lines; a null id is an id like others.
    """
    # The other columns travel as one, so that none clashes with a column made here.
    rows = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("others"),
                       _copy().alias("copy"))
    bits = bitmaps.select(F.col("doc_id").alias("id"), F.col("_copy").alias("of"), "keep")
    joined = rows.join(bits, F.col("copy").eqNullSafe(F.col("of")) & F.col("doc_id").eqNullSafe(F.col("id")), "left")
    lines = joined.withColumn("lines", F.split(F.coalesce("text", F.lit("")), "\n"))
    kept = lines.withColumn("kept", F.when(F.col("keep").isNotNull(), F.expr(
        "filter(lines, (line, i) -> coalesce(shiftright(keep[i div 64], i % 64) & 1, 1) = 1)")))
    made = {
        "text": F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")),
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.when(F.col("kept").isNull(), 0).otherwise(F.size("lines") - F.size("kept")).cast("long"),
    }
    return kept.select(*[(made[name] if name in made else F.col("others").getField(name)).alias(name)
                         for name in docs.columns], *[made[name].alias(name) for name in made if name not in docs.columns])
