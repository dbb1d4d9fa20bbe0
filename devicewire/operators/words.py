"""Word counts over event names and readings.

Words are split at every single space (see
:func:`devicewire.functions.text.split_words`): empty words count, and case,
punctuation, tabs and newlines are kept.  Counting is a grouped count, which
Spark aggregates map-side before one shuffle on the word, so even a word
that is a large share of all words costs little network.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devicewire.functions.json import field_value, json_kind
from devicewire.functions.text import split_words
from devicewire.operators.messages import with_message


def words(df: DataFrame, text: str, word: str = "word", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word of column ``text`` (null text gives no rows)."""
    return df.select(*keep, F.explode(split_words(F.col(text))).alias(word))


def tokenize(df: DataFrame, text: str, keep: tuple[str, ...]) -> DataFrame:
    """One row per word occurrence with its 0-based ``position``."""
    return df.select(
        *keep, F.posexplode(split_words(F.col(text))).alias("position", "word")
    ).withColumn("position", F.col("position").cast("int"))


def word_count(df: DataFrame, text: str, word: str) -> DataFrame:
    """``<word>, count``: occurrences of every word of column ``text``."""
    return words(df.select(text), text, word).groupBy(word).agg(F.count(F.lit(1)).alias("count"))


def message_texts(records: DataFrame, fields: list[str], *, deduplicate: bool = True) -> DataFrame:
    """``partition, offset, timestamp`` and one text column per field.

    A field's text is set when the record's value is a JSON object whose
    field is a JSON string, else null.  Records are parsed first and
    deduplicated afterwards, so the shuffle that removes redelivered copies
    carries only these narrow rows, not whole JSON values.
    """
    parsed = with_message(records.select("partition", "offset", "timestamp", "value"))
    texts = []
    for field in fields:
        value = field_value(F.col("_obj"), field)
        texts.append(F.when(json_kind(value) == "string", F.try_variant_get(value, "$", "string")).alias(field))
    narrow = parsed.select("partition", "offset", "timestamp", *texts)
    return narrow.dropDuplicates(["partition", "offset"]) if deduplicate else narrow


def message_text(records: DataFrame, field: str, *, deduplicate: bool = True) -> DataFrame:
    """``timestamp`` and ``text`` of records whose ``field`` is a JSON string.

    Absent, null or non-string fields and records that are not JSON objects
    give no row; ``deduplicate=False`` keeps redelivered copies (the caller
    removed them already).
    """
    texts = message_texts(records, [field], deduplicate=deduplicate)
    return texts.where(F.col(field).isNotNull()).select("timestamp", F.col(field).alias("text"))


def message_word_counts(records: DataFrame, field: str, word: str) -> DataFrame:
    """Occurrences of each word of ``field`` over every topic record."""
    return word_count(message_text(records, field), "text", word)


def window_word_counts(
    records: DataFrame,
    field: str,
    word: str,
    duration: str = "20 seconds",
    slide: str | None = None,
    *,
    deduplicate: bool = True,
) -> DataFrame:
    """``window_start, <word>, count`` per arrival window of the topic.

    Windows are aligned to the Unix epoch; with ``slide`` they overlap and a
    record counts in every window that holds it.
    """
    return text_window_counts(message_text(records, field, deduplicate=deduplicate), "text", word, duration, slide)


def text_window_counts(
    texts: DataFrame, text: str, word: str, duration: str = "20 seconds", slide: str | None = None
) -> DataFrame:
    """Word counts of column ``text`` per window of column ``timestamp``."""
    win = F.window("timestamp", duration, slide) if slide else F.window("timestamp", duration)
    exploded = texts.select(win.start.alias("window_start"), F.explode(split_words(F.col(text))).alias(word))
    return exploded.groupBy("window_start", word).agg(F.count(F.lit(1)).alias("count"))


def last_window_counts(window_counts: DataFrame, word: str) -> DataFrame:
    """Per word, the count of the last window it occurred in.

    ``max`` over ``struct(window_start, count)`` keeps the latest window's
    count and aggregates map-side.  Columns ``<word>, count,
    last_window_start``.
    """
    last = F.max(F.struct("window_start", "count")).alias("m")
    return window_counts.groupBy(word).agg(last).select(
        word, F.col("m.count").alias("count"), F.col("m.window_start").alias("last_window_start")
    )


def ranked(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans a distributed top-k (each partition keeps its
    own k best), so only ``k`` rows per partition reach the final task.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group by ``order``, with their rank.

    A ``row_number() <= k`` filter lets Spark limit each group before the
    window's shuffle, so a large group never travels whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def both_word_counts(
    df: DataFrame, parts: dict[str, str], tag: str = "counts_table", word: str = "word"
) -> DataFrame:
    """Word counts of several text columns from a single pass over ``df``.

    ``parts`` maps a tag to a column; every word is tagged with its column's
    tag, so one scan and one shuffle count all of them.
    """
    def tag_words(t: str, col: str) -> Column:
        labelled = F.transform(
            split_words(F.col(col)), lambda w: F.struct(F.lit(t).alias(tag), w.alias(word))
        )
        empty = F.array().cast(f"array<struct<{tag}:string,{word}:string>>")
        return F.coalesce(labelled, empty)

    arrays = [tag_words(t, col) for t, col in parts.items()]
    exploded = df.select(F.explode(F.concat(*arrays)).alias("w")).select("w.*")
    return exploded.groupBy(tag, word).agg(F.count(F.lit(1)).alias("count"))


def trending(records: DataFrame, field: str, word: str, k: int = 10) -> DataFrame:
    """The ``k`` words of each arrival hour whose share of all words rose most.

    A word's share is compared with its share over all earlier hours together.
    Columns ``hour, rank, <word>, count, share, earlier_share``; the empty word
    is left out, and ties go to the smaller word.
    """
    counts = window_word_counts(records, field, word, "1 hour").where(F.col(word) != "").withColumnRenamed("window_start", "hour")
    before = lambda w: w.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    # One row an hour: the only window that all rows share.
    hours = counts.groupBy("hour").agg(F.sum("count").alias("all"))
    hours = hours.withColumn("all_before", F.sum("all").over(before(Window.partitionBy(F.lit(0)))))
    words_before = F.coalesce(F.sum("count").over(before(Window.partitionBy(word))), F.lit(0))
    rows = counts.withColumn("before", words_before).join(hours, "hour").where("all_before > 0")
    # Within an hour both totals are the same for all words, so whole numbers order the rises exactly.
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    rise = whole("count") * whole("all_before") - whole("before") * whole("all")
    place = F.row_number().over(Window.partitionBy("hour").orderBy(F.col("rise").desc(), word))
    return rows.withColumn("rise", rise).where("rise > 0").withColumn("rank", place).where(F.col("rank") <= k).select(
        "hour", "rank", word, "count",
        (F.col("count") / F.col("all")).alias("share"), (F.col("before") / F.col("all_before")).alias("earlier_share"),
    )
