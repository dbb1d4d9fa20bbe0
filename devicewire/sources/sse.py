"""Server-sent-event framing of captured event text.

A capture is the text an SSE client received.  Lines end at CRLF, LF or CR;
a blank line ends a frame; lines starting with a colon are comments; other
lines split at the first colon into field and value, with one leading space
of the value removed (a line without a colon is a field with an empty value).
``event`` sets the frame's name (last one wins), ``data`` values are joined by
LF, other fields are ignored.  Frames without data are not emitted, and an
unfinished frame at the end of a capture is dropped.

A capture held as one row is framed inside it with array functions, without a
shuffle.  Capture files are read line by line, and a large one in many parts
(:func:`read_capture_lines`, :func:`frames_of_lines`), so that one endless capture
keeps the whole cluster busy.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Name of a frame that carries no event line.
DEFAULT_EVENT = "message"

# A complete frame: one or more non-empty lines, then a blank line.  Possessive,
# so that a frame of many lines does not exhaust the matcher's stack.
_FRAME_PATTERN = r"(?m)^((?:[^\n]++\n)++)\n"


def _field(line: Column) -> Column:
    return F.substring_index(line, ":", 1)


def _value(line: Column) -> Column:
    after = F.substring(line, F.instr(line, ":") + 1, F.length(line))
    value = F.when(after.startswith(" "), F.substring(after, 2, F.length(after))).otherwise(after)
    return F.when(F.instr(line, ":") > 0, value).otherwise(F.lit(""))


def _frame_struct(frame_text: Column) -> Column:
    lines = F.filter(F.split(frame_text, "\n", -1), lambda x: x != "")
    fields = F.filter(lines, lambda x: ~x.startswith(":"))
    names = F.transform(F.filter(fields, lambda x: _field(x) == "event"), _value)
    data = F.transform(F.filter(fields, lambda x: _field(x) == "data"), _value)
    return F.struct(
        F.coalesce(F.try_element_at(names, F.lit(-1)), F.lit(DEFAULT_EVENT)).alias("event"),
        F.when(F.size(data) > 0, F.array_join(data, "\n")).alias("body"),
    )


def frame_captures(text: Column) -> Column:
    """Array of ``struct(event, body)`` for the emitted frames of ``text``."""
    normalized = F.regexp_replace(text, r"\r\n?", "\n")
    frames = F.transform(
        F.regexp_extract_all(normalized, F.lit(_FRAME_PATTERN), 1), _frame_struct
    )
    return F.filter(frames, lambda f: f["body"].isNotNull())


def frames_of_captures(captures: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per emitted frame: ``capture_id``, ``keep`` columns, ``frame, event, body``.

    ``frame`` is the 1-based position among the capture's emitted frames.
    """
    exploded = captures.select(
        "capture_id", *keep, F.posexplode(frame_captures(F.col("text"))).alias("pos", "f")
    )
    return exploded.select(
        "capture_id",
        *keep,
        (F.col("pos") + 1).cast("bigint").alias("frame"),
        F.col("f.event").alias("event"),
        F.col("f.body").alias("body"),
    )


def read_capture_files(spark: SparkSession, path: str, *, streaming: bool = False) -> DataFrame:
    """Captured SSE files as capture rows ``capture_id, source, captured_at, text``.

    Each file is one capture, read whole (``wholetext``), so a frame never
    straddles two rows; ``capture_id`` is a hash of the file path and
    ``captured_at`` its modification time.  With ``streaming`` new files are
    picked up as they land.
    """
    reader = spark.readStream if streaming else spark.read
    raw = reader.format("text").option("wholetext", "true").load(path)
    return raw.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("capture_id"),
        F.col("_metadata.file_path").alias("source"),
        F.col("_metadata.file_modification_time").alias("captured_at"),
        F.col("value").alias("text"),
    )


def read_capture_lines(spark: SparkSession, path: str, *, streaming: bool = False) -> DataFrame:
    """Captured SSE files as lines: ``capture_id, source, captured_at, part, line``.

    Columns are those of :func:`read_capture_files`.  Spark splits a large file
    by ``spark.sql.files.maxPartitionBytes``; ``part`` is where a line's split begins.
    """
    reader = spark.readStream if streaming else spark.read
    return reader.format("text").load(path).select(
        F.xxhash64(F.col("_metadata.file_path")).alias("capture_id"),
        F.col("_metadata.file_path").alias("source"),
        F.col("_metadata.file_modification_time").alias("captured_at"),
        F.col("_metadata.file_block_start").alias("part"),
        F.col("value").alias("line"),
    )


def _parts(lines: DataFrame) -> DataFrame:
    """What the parts before each part hold, and whether its first blank line ends a frame begun there.

    One row per part, so a window over all parts of a capture stays small.
    """
    end, data = F.col("kind") == "end", F.col("kind") == "data"
    parts = lines.groupBy("capture_id", "part").agg(
        F.count_if(end).alias("ends"),
        F.count_if("whole").alias("frames"),
        F.max(F.when(data, F.struct("part", "at"))).alias("last_data"),
        F.max(F.when(end, F.struct("part", "at"))).alias("last_end"),
        F.max(F.when(end & (F.col("ended") == 0), F.col("whole"))).alias("first_whole"),
    )
    earlier = Window.partitionBy("capture_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    last_data, last_end = F.max("last_data").over(earlier), F.max("last_end").over(earlier)
    begun = last_data.isNotNull() & (last_end.isNull() | (last_data > last_end))
    parts = parts.withColumn("completes", F.coalesce(begun & ~F.col("first_whole"), F.lit(False)).cast("int"))
    return parts.select(
        "capture_id",
        "part",
        "completes",
        F.coalesce(F.sum("ends").over(earlier), F.lit(0)).alias("ends_before"),
        F.coalesce(F.sum(F.col("frames") + F.col("completes")).over(earlier), F.lit(0)).alias("frames_before"),
    )


def frames_of_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The frames of :func:`frames_of_captures`, from the rows of :func:`read_capture_lines`.

    ``lines`` must come straight from the reader, whose tasks hold the lines of a
    part in order.  Lines are put in order within their part only; a frame may
    span parts.  ``keep`` columns must be the same in all lines of a capture.
    """
    field = _field(F.col("line"))
    kind = F.when(F.col("line") == "", "end").when(field.isin("event", "data"), field)
    lines = lines.select(
        "capture_id", *keep, "part", F.monotonically_increasing_id().alias("at"), kind.alias("kind"), _value(F.col("line")).alias("value")
    ).where("kind is not null")

    end, data = F.col("kind") == "end", F.col("kind") == "data"
    so_far = Window.partitionBy("capture_id", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    last_data, last_end = F.max(F.when(data, F.col("at"))).over(before), F.max(F.when(end, F.col("at"))).over(before)
    lines = lines.withColumns({
        "ended": F.count_if(end).over(before),
        "whole": end & last_data.isNotNull() & (last_end.isNull() | (last_data > last_end)),
    }).withColumn("frame", F.count_if("whole").over(so_far))

    placed = lines.join(_parts(lines), ["capture_id", "part"])
    place = F.struct("part", "at", "value")
    frames = placed.groupBy("capture_id", (F.col("ended") + F.col("ends_before")).alias("run")).agg(
        *[F.any_value(c).alias(c) for c in keep],
        F.max(F.when(end, F.col("frame") + F.col("frames_before") + F.col("completes"))).alias("frame"),
        F.max(F.when(F.col("kind") == "event", place))["value"].alias("event"),
        F.array_sort(F.collect_list(F.when(data, place)))["value"].alias("data"),
    )
    return frames.where("frame is not null and size(data) > 0").select(
        "capture_id",
        *keep,
        "frame",
        F.coalesce("event", F.lit(DEFAULT_EVENT)).alias("event"),
        F.array_join("data", "\n").alias("body"),
    )
