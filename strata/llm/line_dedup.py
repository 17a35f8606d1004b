"""Delete passages of whole lines that an earlier document, or the same one, already holds.

Every line is hashed.  Of each stretch of lines with ``min_words`` words the least hash is kept, so any
repeated passage of that many words holds a kept line.  Kept lines that occur before show which
documents have repeats.  In these, a stretch goes if all of it occurs before, and stretches that touch
make one passage, which thus extends to both sides as far as the text is a repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from strata.llm.expressions import let

WORD = r"[^\x20\x09-\x0D]+"
#: Tasks that the copies of one stretch are dealt over at most.
PARTS = 1024


def _lines(docs: DataFrame) -> DataFrame:
    """A row per line that has words: its document and number, hash, and words before it."""
    lines = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("line", "words")
    ).select(
        "doc_id", "text_hash", "line", F.xxhash64("words").alias("hash"),
        F.regexp_count("words", F.lit(WORD)).alias("n_words"),
    ).where(F.col("n_words") > 0).dropDuplicates(["doc_id", "text_hash", "line"])
    so_far = _of_document().orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    return lines.withColumn("before", F.coalesce(F.sum("n_words").over(so_far), F.lit(0)))


def _of_document():
    return Window.partitionBy("doc_id", "text_hash")


def _fingerprints(lines: DataFrame, min_words: int) -> DataFrame:
    """The least hash of every stretch of lines with ``min_words`` words."""
    stretch = _of_document().orderBy("before").rangeBetween(Window.currentRow, min_words - 1)
    least = F.when(F.sum("n_words").over(stretch) >= min_words, F.min("hash").over(stretch))
    return lines.select("doc_id", "text_hash", least.alias("hash")).where(F.col("hash").isNotNull()).distinct()


def _stretches(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest run of lines with ``min_words`` words from every line on, and up to every line.

    ``start`` and ``end`` count the document's words before and up to the end of the run, ``key`` is a
    hash of all its lines.  Equal passages have equal runs, and these cover every line of a passage.
    """
    onward = _of_document().orderBy("before").rangeBetween(Window.currentRow, min_words - 1)
    back = _of_document().orderBy("upto").rangeBetween(1 - min_words, Window.currentRow)

    def run(over: WindowSpec) -> Column:
        return F.when(F.sum("n_words").over(over) >= min_words, F.struct(
            F.xxhash64(F.collect_list("hash").over(over)).alias("key"),
            F.min("before").over(over).alias("start"), F.max("upto").over(over).alias("end"),
            F.min("line").over(over).alias("first_line"), F.max("line").over(over).alias("last_line"),
        ))

    runs = lines.withColumn("upto", F.col("before") + F.col("n_words")).select(
        "doc_id", "text_hash", run(onward).alias("onward"), run(back).alias("back")
    )
    either = F.explode(F.array_distinct(F.array("onward", "back"))).alias("run")
    return runs.select("doc_id", "text_hash", either).where(F.col("run").isNotNull()).select("doc_id", "text_hash", "run.*")


def repeated_passages(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """Passages to delete: ``doc_id, text_hash, first_line, last_line, n_words``.

    Every line of a passage belongs to a run of lines with at least ``min_words`` words together that
    occurs earlier as a whole; lines without words don't count.  Earlier means in a document with a
    smaller id or, in one document, further up and without overlap.  ``text_hash`` tells rows with the
    same id apart; rows equal in both are one document.
    """
    from strata.session import checkpoint_root

    checkpoint_root(docs.sparkSession)
    lines = _lines(docs).checkpoint()
    prints = _fingerprints(lines, min_words)
    within = lines.groupBy("doc_id", "text_hash", "hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = (
        prints.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
        .unionByName(within.select("hash").distinct()).distinct()
    )
    documents = prints.join(shared, "hash").select(F.col("doc_id").alias("d"), F.col("text_hash").alias("t")).distinct()
    of_candidate = F.col("doc_id").eqNullSafe(F.col("d")) & F.col("text_hash").eqNullSafe(F.col("t"))
    candidates = lines.join(documents, of_candidate, "left_semi")

    # a stretch may be in a large share of all documents, so its rows are dealt over many tasks
    part = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(PARTS)).cast("int")
    runs = _stretches(candidates, min_words).withColumn("part", part)
    place = F.struct("doc_id", "text_hash", "start", "end")
    first = runs.groupBy("key").agg(
        F.min(place).alias("first"), F.max(place).alias("latest"), F.collect_set("part").alias("parts")
    ).where(F.col("first") < F.col("latest")).select("key", "first", F.explode("parts").alias("part"))
    same = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & F.col("text_hash").eqNullSafe(F.col("first.text_hash"))
    again = runs.join(first, ["key", "part"]).where((place > F.col("first")) & ~(same & (F.col("start") < F.col("first.end"))))

    in_order = _of_document().orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("start") <= reached, 0).otherwise(1)
    passages = again.withColumn("begins", begins).withColumn("passage", F.sum("begins").over(in_order))
    return passages.groupBy("doc_id", "text_hash", "passage").agg(
        F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line"),
        (F.max("end") - F.min("start")).alias("n_words"),
    ).drop("passage")


def delete_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents in a column ``row``, the text that is left of each, and the number of lines deleted."""
    spans = passages.groupBy(F.col("doc_id").alias("d"), F.col("text_hash").alias("t")).agg(
        F.array_sort(F.collect_list(F.struct("first_line", "last_line"))).alias("spans")
    )
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("h"))

    def outside(lines: Column) -> Column:
        """The lines before each passage, from the end of the one before it, and those after the last."""
        ends = F.concat(F.array(F.lit(-1)), F.transform("spans", lambda s: s["last_line"]))
        starts = F.concat(F.transform("spans", lambda s: s["first_line"]), F.array(F.size(lines)))
        gaps = F.arrays_zip(ends.alias("after"), starts.alias("until"))
        return F.flatten(F.transform(gaps, lambda g: F.slice(lines, g["after"] + 2, g["until"] - g["after"] - 1)))

    left = let(F.split("row.text", "\n"), outside)
    return rows.join(spans, F.col("row.doc_id").eqNullSafe(F.col("d")) & (F.col("h") == F.col("t")), "left").select(
        "row", F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(F.array_join(left, "\n")).alias("left"),
        F.coalesce(F.aggregate("spans", F.lit(0), lambda n, s: n + s["last_line"] - s["first_line"] + 1), F.lit(0)).alias("n_deleted"),
    )


def dedup_lines(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """The documents without their repeated passages; those with no word left are dropped.

    Columns stay as they are, but ``n_chars``, if there is one, counts the new text.  Documents that
    had no repeated passage are kept unchanged, empty and null texts too.
    """
    cut = delete_passages(docs, repeated_passages(docs, min_words))
    kept = cut.where((F.col("n_deleted") == 0) | F.col("left").rlike(WORD))
    changed = {"text": F.col("left"), "n_chars": F.when(F.col("n_deleted") > 0, F.length("left")).otherwise(
        F.col("row.n_chars")) if "n_chars" in docs.columns else None}
    return kept.select(*(
        changed[c].cast(docs.schema[c].dataType).alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns
    ))


def line_dedup(spark, folder: str) -> DataFrame:
    """Text of every document in ``folder`` without repeated passages, and how many lines it lost."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return delete_passages(docs, repeated_passages(docs)).select("row.doc_id", F.col("left").alias("text"), "n_deleted")
